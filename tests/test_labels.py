"""A whole map label, for a school with two engagement returns."""

from __future__ import annotations

from geoharmony.plans.labels import DICTIONARY, render_labels


def test_label_of_a_school_with_two_returns(spark):
    rows = [(7, "England", "St Mary's & Co", "SUPP"), (7, "England", "St Mary's & Co", "120"), (8, "Wales", None, "5")]
    schools = spark.createDataFrame(rows, "urn long, country string, schname string, total_pupils string")
    labels = {row["urn"]: row["html_label"] for row in render_labels(schools, ["total_pupils"]).collect()}
    assert labels[7].count("<h3>") == 1
    assert labels[7].startswith("<h3>St Mary&#39;s &amp; Co <small>URN 7</small></h3><dl><dt title='")
    assert labels[7].count("<dl>") == 2 and labels[7].count("<dd style='color:#000000'>120</dd>") == 1
    assert labels[7].count("<dd style='color:#A9A9A9'>") == 1
    assert labels[7].endswith("</dl>") and DICTIONARY["total_pupils"][0] in labels[7].replace("&amp;", "&")
    assert labels[8].count("<h3>") == 1
