"""HTML to plain text, with built-in expressions only."""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName, as_column, evaluate_once
from reviewtide.functions.text import from_code_point

_COMMENT = r"!--.*?-->"
_HIDDEN_ELEMENT = r"(script|style)(?=[\s/>])[^>]*+>.*?</\1(?=[\s/>])[^>]*+>"
_TAG = r"[/!]?[a-z][^>]*+>"
_MARKUP = rf"(?is)<(?:{_COMMENT}|{_HIDDEN_ELEMENT}|{_TAG})"

# For tags, comments, scripts and styles: the closer, and the start of the opener.
_CLOSERS_AND_OPENERS = {
    ">": "<",
    "-->": "<!(?=--)",
    r"</script[\s/>]": "<s(?=cript)",
    r"</style[\s/>]": "<s(?=tyle)",
}
_ESCAPE = "\x01"
_ESCAPED = "\x01a"
_DISARMED = "\x01b"
_SHORT_HTML_BYTES = 1024

_ENTITY_OR_TEXT = r"[^&]++|&(?:#?\w++;)?"

# The named characters of HTML 4 and the apostrophe. Map lookups scan in order, so the common low code points lead.
_NAMED_ENTITIES = sorted(
    (name2codepoint | {"apos": ord("'")}).items(), key=lambda entry: entry[1]
)
_NAMED_ENTITIES_JSON = json.dumps(
    {f"&{name};": chr(code) for name, code in _NAMED_ENTITIES}
)


def clean_html(html: ColumnOrName) -> Column:
    """The text of an HTML fragment or page; the empty string for null.

    Comments, scripts, styles and tags vanish without a separator, since search engines put `<b>` inside words.
    Entities are decoded afterwards and only once, so `&lt;b&gt;` survives as the text `<b>`. The time is linear in the
    length of the text, however much of its markup is left open.
    """
    html = as_column(html)
    is_long = F.octet_length(html) > _SHORT_HTML_BYTES
    text = F.when(is_long, _remove_markup_in_linear_time(html)).otherwise(
        F.regexp_replace(html, _MARKUP, "")
    )

    def decoded(plain: Column) -> Column:
        return F.when(plain.contains("&"), decode_entities(plain)).otherwise(
            F.coalesce(plain, F.lit(""))
        )

    return evaluate_once(text, decoded)


def _remove_markup_in_linear_time(html: Column) -> Column:
    """Removes what `_MARKUP` does, without letting any opener search the rest of the text for a closer in vain.

    The openers beyond the last closer of their kind are first disarmed by a mark, which makes plain text of `<b` and
    `<!--`, and a plain tag of `<script` and `<style`. The mark's own character is escaped meanwhile.
    """
    safe = F.replace(html, F.lit(_ESCAPE), F.lit(_ESCAPED))
    for closer, opener in _CLOSERS_AND_OPENERS.items():
        safe = F.regexp_replace(safe, rf"(?is)\A.*{closer}|{opener}", f"$0{_DISARMED}")
    plain = F.replace(F.regexp_replace(safe, _MARKUP, ""), F.lit(_DISARMED))
    return F.replace(plain, F.lit(_ESCAPED), F.lit(_ESCAPE))


def decode_entities(text: Column) -> Column:
    """Replace named, decimal and hex entities. Invalid and unterminated ones stay as they are."""
    named = F.from_json(F.lit(_NAMED_ENTITIES_JSON), "map<string, string>")

    def decode(piece: Column) -> Column:
        character = F.when(
            piece.startswith("&#"),
            evaluate_once(_parse_code_point(piece), from_code_point),
        )
        return F.coalesce(character.when(piece.startswith("&"), named[piece]), piece)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0), decode), ""
    )


def _parse_code_point(piece: Column) -> Column:
    decimal = F.regexp_substr(piece, F.lit(r"(?<=&#)0*[0-9]{1,7}(?=;)"))
    hexadecimal = F.regexp_substr(piece, F.lit(r"(?<=&#[xX])0*\p{XDigit}{1,6}(?=;)"))
    return F.coalesce(decimal, F.conv(hexadecimal, 16, 10)).try_cast("int")
