-- The watched terms in order, each with a pattern that ignores ASCII case.
FROM (
    VALUES (1, '고장', '고장'), (2, 'AS', '[Aa][Ss]'), (3, '환불', '환불'), (4, '반품', '반품'),
           (5, '소음', '소음'), (6, '불량', '불량'), (7, '오류', '오류')
) AS watched(term_rank, term, pattern)
