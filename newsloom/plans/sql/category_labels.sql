SELECT unnest([
    'AI', '빅데이터', '블록체인', '사물인터넷', '클라우드', '로봇', '자율주행', '반도체',
    '스타트업', '핀테크', '보안', '메타버스', '양자컴퓨팅', 'AR/VR', '기타'
]) AS label
