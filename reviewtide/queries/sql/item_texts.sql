-- The search items whose cleaned text is not empty.
SELECT *
FROM (
    SELECT *,
           regexp_replace(
               array_to_string(list_transform([title, description], lambda html: ${text_of_html}), ' '),
               '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS review_text
    FROM ${search_items}
)
WHERE review_text <> ''
