-- An expression: the list of tokens in review_text.
list_filter(
    regexp_extract_all(review_text, '[가-힣]{2,5}'),
    lambda token: token NOT IN ('그리고', '하지만', '그래서', '이게', '저도', '정말', '너무', '진짜'))
