"""Table layouts and vocabulary shared by every part of the library.

A graph is held as plain DataFrames:

* ``quads``    every parsed statement, a bag (repeats are data);
* ``edges``    the statements that are not type assertions, same columns;
* ``types``    one row per type assertion: subject, type, context;
* ``vertices`` one row per distinct term text: kind and greatest type.

IRIs are stored without angle brackets, blank nodes as ``_:label`` and the
default graph as the empty string.
"""

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

# Vocabulary IRIs that the graph model itself depends on.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = RDF + "type"
RDF_SUBJECT = RDF + "subject"
RDF_OBJECT = RDF + "object"
RDF_FIRST = RDF + "first"
RDF_REST = RDF + "rest"
RDF_NIL = RDF + "nil"
RDF_LANG_STRING = RDF + "langString"
XSD_STRING = XSD + "string"
XSD_LONG = XSD + "long"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_FLOAT = XSD + "float"
XSD_BOOLEAN = XSD + "boolean"

RESOURCE = "resource"
LITERAL = "literal"

# The suffix that turns a cube cell into the context holding its facts,
# and the suffix that turns a grouping value into its group node.
CELL_CONTEXT_SUFFIX = "-mod"
GROUP_SUFFIX = "-Group"

QUAD_COLUMNS = ["s", "p", "o", "g", "o_kind", "datatype", "lang"]
EDGE_COLUMNS = QUAD_COLUMNS
SPOG = ["s", "p", "o", "g"]

QUAD_SCHEMA = StructType(
    [
        StructField("s", StringType(), False),
        StructField("p", StringType(), False),
        StructField("o", StringType(), False),
        StructField("g", StringType(), False),
        StructField("o_kind", StringType(), False),
        StructField("datatype", StringType(), True),
        StructField("lang", StringType(), True),
    ]
)

TYPE_SCHEMA = StructType(
    [
        StructField("s", StringType(), False),
        StructField("type", StringType(), False),
        StructField("g", StringType(), False),
    ]
)

VERTEX_SCHEMA = StructType(
    [
        StructField("value", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("type", StringType(), True),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
        StructField("arrived", TimestampNTZType(), False),
    ]
)

TRIG_SCHEMA = StructType(
    [
        StructField("doc_id", LongType(), False),
        StructField("path", StringType(), False),
        StructField("body", StringType(), False),
        StructField("arrived", TimestampNTZType(), False),
    ]
)
