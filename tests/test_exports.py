"""CSV exports: what fits is landed unchanged, the rest is quarantined."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from formcast.sources.exports import land_export
from formcast.sources.io import stored_table

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("share", T.DoubleType()), T.StructField("late", T.BooleanType())])

# Made up for the test: quotes, line breaks, spaces and values of a wrong type.
LINES = '''id,name,share,late
1,"a, ""b""\r\nc ",0.5,true
2,,,
3,"",1e-3,false
3,"",1e-3,false
n/a,text,1.0,true
5,\\,9d,true
6,x,1.0,maybe
7,few
8,x,1.0,true,more
99999999999999999999,x,1.0,true
9, é\\,-2,false
'''


def test_export_is_typed_and_misfits_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="formcast-export-")
    with open(f"{folder}/part.csv", "w", newline="") as f:
        f.write(LINES)
    landed = land_export(spark, f"{folder}/part.csv", SCHEMA, f"{folder}/landed", f"{folder}/refused")
    assert landed.schema == SCHEMA
    assert sorted(map(tuple, landed.collect()), key=str) == sorted([
        (1, 'a, "b"\r\nc ', 0.5, True), (2, None, None, None), (3, "", 0.001, False), (3, "", 0.001, False),
        (9, " é\\", -2.0, False)], key=str)
    refused = stored_table(spark, f"{folder}/refused")
    assert sorted(r.id for r in refused.collect()) == ["5", "6", "7", "8", "99999999999999999999", "n/a"]
