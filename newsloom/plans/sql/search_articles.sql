SELECT * FROM ${text_hits} WHERE place <= 10
