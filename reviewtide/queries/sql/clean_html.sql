SELECT page_id, ${text_of_html} AS clean_text
FROM pages
