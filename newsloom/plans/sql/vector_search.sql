SELECT * FROM ${vector_hits} WHERE place <= 10
