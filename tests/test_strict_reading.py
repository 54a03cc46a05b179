"""Text after a JSON value, and streams over tables of several part files."""

import os

from dimflow.operators import changelog
from dimflow.plans import words


def test_text_after_the_record_is_rejected(spark):
    # Made-up records, most of them deliberately corrupted.
    good = '{"database":"shopdb","table":"t","type":"insert","ts":1,"data":{"id":1}}'
    values = [good, f" {good}\n", f"{good}] }}", f'{good}],[{{"b":2}}', f"{good}] garbage }}", f"{good},{good}", f"{good} x",
              '{"a":1,"a":2}', '{"a":1,"a":2}] }', "[1,2]", "null", "", "[", f"{good},"]
    rows = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    found = {r.seq: r.reason for r in changelog.classify_changes(rows).select("seq", "reason").collect()}
    bad = "bad_json"
    assert [found[i] for i in range(len(values))] == [None, None, bad, bad, bad, bad, bad, "duplicate_key", bad,
                                                      "not_object", "not_object", bad, bad, bad]
