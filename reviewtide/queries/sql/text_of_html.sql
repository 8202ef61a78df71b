-- An expression: the plain text of the value called html.
coalesce(array_to_string(list_transform(
    regexp_extract_all(
        regexp_replace(
            html,
            '(?s)<!--.*?-->|(?i:<script([\s/][^>]*)?>.*?</script\s*>|<style([\s/][^>]*)?>.*?</style\s*>)'
                || '|<[/!]?[A-Za-z][^>]*>',
            '', 'g'),
        '&#?\w+;|&|[^&]+'),
    lambda piece: coalesce(
        CASE WHEN regexp_full_match(piece, '&#0*[1-9][0-9]*;') THEN try(chr(piece[3:-2]::INTEGER))
             WHEN regexp_full_match(piece, '(?i)&#x0*[1-9a-f][0-9a-f]*;') THEN try(chr(('0x' || piece[4:-2])::INTEGER))
             ELSE MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                       '&nbsp;': chr(160), '&middot;': '·', '&copy;': '©'}[piece] END,
        piece)), ''), '')
