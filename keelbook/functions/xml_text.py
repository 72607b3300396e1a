"""Render XML elements as strings, so that documents can be assembled from separately rendered children."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keelbook.functions.sql import literal

# The characters that XML 1.0 does not allow anywhere, as the body of a regex character class.
INVALID_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"

# Escape sequences for attribute values. A parser would normalize unescaped tabs and line breaks to spaces.
ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}

# Placeholder for child elements that are rendered separately. Rendered text can never contain this character.
PLACEHOLDER_SQL = "chr(1)"


def strip_invalid_chars_sql(text: str) -> str:
    """Build a SQL expression that removes characters not allowed in XML."""
    return f"regexp_replace({text}, {literal(f'[{INVALID_XML_CHARS}]')}, '')"


def escape_sql(text: str) -> str:
    """Build a SQL expression that escapes free text for use as an XML attribute value."""
    escaped = strip_invalid_chars_sql(text)
    for character, entity in ESCAPES.items():
        escaped = f"replace({escaped}, chr({ord(character)}), '{entity}')"
    return escaped


def element_sql(tag: str, attributes: Mapping[str, str], *children: str) -> str:
    """Build SQL for an XML element, omitting null attributes and children. Pass free text through `escape_sql`."""
    parts = [literal(f"<{tag}")]
    parts += [
        f"""concat(' {name}="', CAST({value} AS string), '"')"""
        for name, value in attributes.items()
    ]
    parts += ["'>'", *children, literal(f"</{tag}>")] if children else ["'/>'"]
    return f"concat_ws('', {', '.join(parts)})"


def element(tag: str, attributes: Mapping[str, str], *children: str) -> Column:
    """Return the `element_sql` expression as a Column."""
    return expr(element_sql(tag, attributes, *children))


def sections_sql(template_sql: str) -> str:
    """Build a SQL generator that splits an element on its placeholders into `xml_text` rows, indexed by `section`."""
    return f"posexplode_outer(split({template_sql}, {PLACEHOLDER_SQL})) AS (section, xml_text)"
