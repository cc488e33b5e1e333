"""Reading capture payloads.

A payload is one ``event`` element. It is parsed once with ``from_xml`` into a struct
whose ``data`` and ``action`` children are arrays of (name, value[, text]) structs; a
field is then the first child with that name. Missing children give null and an
empty ``value`` gives ''. Entities are decoded and nothing is trimmed.

The parser stops at the end of the first root element, so a payload is put inside an
element of its own, in front of an end mark. The parser then reads all of it, and what
it finds tells whether the payload is a single element with nothing but comments around.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from authtrail.schemas import PAYLOAD_XML

#: Options for ``from_xml``: keep bad payloads in ``_corrupt_record`` instead of
#: failing, keep surrounding white space in values, and list elements of other names.
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "wildcardColName": "others",
}

# A declaration and a document type may only stand before the root element, not inside another.
_BEFORE_ROOT = r"(?s)^(?:<\?xml\s.*?\?>)?+((?:\s++|<!--.*?-->|<\?.*?\?>)*+)(?:<!DOCTYPE[^\[>]*+(?:\[[^\]]*+\])?+\s*+>)?+"


def parse_payload(event_data: Column, fields: Callable[[Column], list[Column]] = lambda event: [event.alias("event")]) -> Column:
    """Parse a payload into ``xml_ok`` and the ``fields`` of its event, as a one-element array to explode.

    ``xml_ok`` is true for one well-formed element. ``fields`` takes the parsed event, which is
    null for a null payload and for a root element of another name, and gives named columns.
    All come from one parse inside the array, so exploding it keeps Spark from repeating the
    parse, or the search for a field, for each use.
    """
    root = F.when(event_data.rlike(r"^\s*+<[?!]"), F.regexp_replace(event_data, _BEFORE_ROOT, "$1")).otherwise(event_data)
    payload = F.from_xml(F.concat(F.lit("<payload>"), root, F.lit("<payload_end/></payload>")), PAYLOAD_XML, XML_OPTIONS)
    count = lambda elements: F.coalesce(F.array_size(elements), F.lit(0))

    def verdict(p: Column) -> Column:
        single = (count(p["payload_end"]) == 1) & (count(p["event"]) + count(p["others"]) == 1)
        clean = single & p["_corrupt_record"].isNull() & p["_VALUE"].isNull()
        return F.struct(clean.alias("xml_ok"), *fields(F.get(p["event"], F.lit(0))))

    return F.transform(F.array(payload), verdict)


def _first_named(children: Column, name: str) -> Column:
    return F.get(F.filter(children, lambda c: c["_name"] == F.lit(name)), 0)


def action_value(event: Column, name: str) -> Column:
    """Value text of the first ``action`` child with that name."""
    return _first_named(event["action"], name)["value"]


def data_value(event: Column, name: str) -> Column:
    """Value text of the first ``data`` child with that name."""
    return _first_named(event["data"], name)["value"]


def data_text(event: Column, name: str) -> Column:
    """The ``text`` child (not the value) of the first ``data`` child with that name."""
    return _first_named(event["data"], name)["text"]
