"""Parsing of the endpoint's SOAP responses.

Spark's XPath functions fail the whole job on one malformed document and ``from_xml`` is too
permissive, so responses are parsed with the standard library's XML parser, in Arrow batches.
"""

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from caserelay.session import register_pickle_by_value

register_pickle_by_value(__name__)

FINDING_FIELDS = ("finding", "fault_code", "fault_text")
XML_SPACE = " \t\r\n"


def classify_reply(body: Column) -> Column:
    """Classify a response body into a struct of ``finding``, ``fault_code`` and ``fault_text``.

    ``finding`` is ``unreadable``, ``soap_fault`` or null.
    """
    schema = ", ".join(f"{name} string" for name in FINDING_FIELDS)
    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and
    # again for the projection.
    return F.arrow_udf(_classify_bodies, schema).asNondeterministic()(body)


def _classify_bodies(bodies: pa.Array) -> pa.Array:
    result_type = pa.struct([(name, pa.string()) for name in FINDING_FIELDS])
    encoded = bodies.fill_null("").dictionary_encode()
    return pa.array(
        map(_classify_body, encoded.dictionary.to_pylist()), result_type
    ).take(encoded.indices)


def _classify_body(body: str) -> tuple[str | None, str | None, str | None]:
    try:
        fault = _find_first_fault(body)
    except expat.ExpatError:
        return "unreadable", None, None
    if fault is None:
        return None, None, None
    return (
        "soap_fault",
        _child_text(fault, "faultcode"),
        _child_text(fault, "faultstring"),
    )


def _find_first_fault(body: str) -> Element | None:
    if "Fault" not in body and "<!ENTITY" not in body:
        # Most responses cannot contain a fault; checking well-formedness is faster without a tree.
        expat.ParserCreate().Parse(body, True)
        return None
    root = _parse_without_prefixes(body)
    return root.find("Body/Fault") if root.tag == "Envelope" else None


def _parse_without_prefixes(body: str) -> Element:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda name, _: builder.start(
        name.rpartition(":")[2], {}
    )
    parser.EndElementHandler = lambda name: builder.end(name.rpartition(":")[2])
    parser.CharacterDataHandler = builder.data
    parser.Parse(body, True)
    return builder.close()


def _child_text(parent: Element, name: str) -> str | None:
    child = parent.find(name)
    return None if child is None else "".join(child.itertext()).strip(XML_SPACE)
