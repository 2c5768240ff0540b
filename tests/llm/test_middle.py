"""Texts rearranged for filling in their middle, against slices of their units."""

import hashlib
import re

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tidyframe.llm import middle


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return (len(units), "plain", None, None, text)
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    first, inner, last = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 20:
        return (len(units), "spm", len(first), len(inner), f"<S>{last}<P>{first}<M>{inner}")
    return (len(units), "psm", len(first), len(inner), f"<P>{first}<S>{last}<M>{inner}")


def test_outputs_equal_slices_and_give_the_text_back(spark, odd_docs, no_docs):
    texts = ["a <P> b", "<", "S><", "漢字", "it's 2 ok\r\n\x00", *[prose(k, k) for k in range(60)], *["é<M" + prose(k, 5) + "P>" for k in range(20)]]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    arranged = middle.fill_in_middle(docs)
    found = arranged.select("*", middle.restored(F.col("output"), F.col("form")).alias("back")).collect()
    expected = [(d, *_expected(d, t), _sha(t or "")) for d, t in docs.collect()]
    got = [(r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output, r.back.sha256) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(r.output_sha256 == _sha(r.output) and _sha(bytes(r.back.text).decode()) == r.back.sha256 for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert middle.middle_report(odd_docs).count() == odd_docs.count() and middle.middle_report(no_docs).count() == 0
