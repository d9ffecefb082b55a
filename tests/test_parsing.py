"""Order-line splitting and strict number text against plain Python definitions."""

import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from riverbed.functions.numbers import decimal_text_to_double, is_decimal_text
from riverbed.functions.records import ORDER_FIELDS, is_blank, quoted_record_ok, split_quoted_fields

FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab,"c 1.-云\t')), max_size=6)


def python_fields(value):
    if value is None or len(value) < 2 or not (value.startswith('"') and value.endswith('"')):
        return None
    parts = value[1:-1].split('","')
    return parts if len(parts) == len(ORDER_FIELDS) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.lists(FIELD_TEXT, min_size=9, max_size=11).map(lambda fs: '"' + '","'.join(fs) + '"'),
    st.text(alphabet=st.sampled_from(list('",a ')), max_size=8), st.none()), min_size=1, max_size=40))
def test_split_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    parts = split_quoted_fields(F.col("value"))
    rows = df.select("value", F.when(quoted_record_ok(F.col("value"), parts, len(ORDER_FIELDS)), parts).alias("f")).collect()
    for r in rows:
        assert r["f"] == python_fields(r["value"]), r["value"]


def test_decimal_text_and_blank_rules(spark):
    # Made-up amount texts, including the junk forms seen in landed messages.
    texts = ["123.0", "10.55", "-3", "007", "", "N/A", "12,50", " 7.5", "abc", "1.2.3", "null", "5.", ".5", "1e3",
             "12\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", is_decimal_text(F.col("t")).alias("ok"), decimal_text_to_double(F.col("t")).alias("d"),
                     is_blank(F.col("t")).alias("blank")).collect()
    pattern = re.compile(r"-?[0-9]+(\.[0-9]+)?")
    for r in rows:
        want = r["t"] is not None and pattern.fullmatch(r["t"]) is not None
        assert r["ok"] == want, r["t"]
        assert r["d"] == (float(r["t"]) if want else None)
        assert r["blank"] == (r["t"] is None or r["t"].strip(" \t\r\n") == "")
