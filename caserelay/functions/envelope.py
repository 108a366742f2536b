"""Serialization of cases to the SOAP envelope expected by the external system."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wire format of the receiving system. Placeholders are payload column names.
ENVELOPE_TEMPLATE = """\
<?xml version="1.0" encoding="utf-8"?>
<soap:Envelope xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" xmlns:xsd="http://www.w3.org/2001/XMLSchema" xmlns:soap="http://schemas.xmlsoap.org/soap/envelope/">
  <soap:Body>
    <VocData>
      <VocNo>{voc_no}</VocNo>
      <CcCode>{cc_code}</CcCode>
      <Description>{desc}</Description>
      <Status>{status}</Status>
      <TrackingDetail>{detail}</TrackingDetail>
    </VocData>
  </soap:Body>
</soap:Envelope>"""

# Maps each XML element to its payload column.
ELEMENT_COLUMNS = {
    "VocNo": "voc_no",
    "CcCode": "cc_code",
    "Description": "desc",
    "Status": "status",
    "TrackingDetail": "detail",
}

# Minimal XML escapes, applied in order. A standalone ">", as in category paths, is not escaped.
MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", "]]>": "]]&gt;"}

# Characters that XML 1.0 forbids even when escaped.
CONTROL_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string, the wire representation of a missing value."""
    return F.coalesce(text, F.lit(""))


def payload_columns() -> dict[str, Column]:
    """Return the five payload columns with nulls replaced by empty strings, for ``withColumns``."""
    return {name: null_to_empty(F.col(name)) for name in ELEMENT_COLUMNS.values()}


def escape_markup(text: Column) -> Column:
    """Escape ``text`` for use as XML element content."""
    for markup, entity in MARKUP_ESCAPES.items():
        text = F.replace(text, F.lit(markup), F.lit(entity))
    return text


def has_markup(text: Column) -> Column:
    """Return whether :func:`escape_markup` would change ``text``."""
    return F.greatest(*(text.contains(markup) for markup in MARKUP_ESCAPES))


def has_control(text: Column) -> Column:
    """Return whether ``text`` contains a control character that XML forbids even when escaped."""
    return text.rlike(CONTROL_PATTERN)


def soap_envelope(escape: bool = True) -> Column:
    """Render a payload row as a SOAP envelope. ``escape=False`` inserts values verbatim."""
    values = payload_columns()
    parts = []
    for literal_text, column, _, _ in Formatter().parse(ENVELOPE_TEMPLATE):
        parts.append(F.lit(literal_text))
        if column:
            parts.append(escape_markup(values[column]) if escape else values[column])
    return F.concat(*parts)
