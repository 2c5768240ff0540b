"""Learned operators, by their accuracy on held-out documents that the tests invent."""

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tidyframe.llm import language, neighbours, outliers, toxicity
from tidyframe.llm.training import held_out


def _accuracy(rows, predicted, label):
    tested = [row for row in rows if row.tested]
    return sum(row[predicted] == row[label] for row in tested) / len(tested)


def test_languages(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 5 + i % 50, lang), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("tested", held_out(F.col("doc_id")))
    profiles = language.learn_profiles(docs.where("not tested"))
    assert _accuracy(language.identify_languages(docs, profiles).collect(), "lang_pred", "lang") >= 0.95
    odd = language.identify_languages(odd_docs, profiles).collect()
    assert len(odd) == odd_docs.count()
    assert {row.lang_pred for row in odd if row.doc_id in (0, 1, 2, 3)} == {language.UNKNOWN}
    nothing = language.learn_profiles(no_docs)
    assert {row.lang_pred for row in language.identify_languages(odd_docs, nothing).collect()} == {language.UNKNOWN}


def test_toxicity(spark, odd_docs, no_docs):
    # The insults are invented syllables; inflected forms differ between the documents.
    rows = [(i, prose(i, 80) + (f" zorqu{prose(i, 1)} blarg{prose(-i, 1)} zorquand" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("tested", held_out(F.col("doc_id")))
    texts = docs.select("doc_id", "text", "tested")
    model = toxicity.learn_toxicity(texts, docs.where("not tested").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    assert _accuracy(scored.collect(), "predicted", "toxic") >= 0.9
    assert all(0 <= row.score <= 1 for row in toxicity.score_toxicity(odd_docs, model).collect())
    unlearned = toxicity.learn_toxicity(no_docs, docs.limit(0))
    assert {row.score for row in toxicity.score_toxicity(odd_docs, unlearned).collect()} == {0.5}


def test_quality_votes(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 60).upper().replace(" ", "!! ") if i % 4 == 0 else prose(i, 60), int(i % 4 != 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("tested", held_out(F.col("doc_id")))
    model = neighbours.learn_quality(docs.select("doc_id", "text"), docs.where("not tested").select("doc_id", "quality"))
    scored = neighbours.score_quality(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    assert _accuracy(scored.collect(), "predicted", "quality") >= 0.95
    assert all(0 <= row.score <= 1 for row in neighbours.score_quality(odd_docs, model).collect())
    unlearned = neighbours.learn_quality(no_docs, docs.limit(0))
    assert {row.score for row in neighbours.score_quality(odd_docs, unlearned).collect()} == {0.5}


def test_outliers_are_rejected_within_their_group(spark, odd_docs, no_docs, scratch):
    rows = [(i, prose(i, 80) if i % 20 else prose(i, 80).upper().replace(" ", "### "), "en", "web") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = outliers.quality_report(docs, scratch + "/some").collect()
    assert all(row.kept == (row.doc_id % 20 != 0) for row in found if not row.base_failed)
    assert outliers.quality_report(odd_docs, scratch + "/odd").count() == odd_docs.count()
    assert outliers.quality_report(no_docs, scratch + "/none").count() == 0


def test_verdicts_do_not_depend_on_the_size_of_a_source(spark, scratch):
    # One source writes in capitals, which is usual there but not in its language; every twentieth text is broken.
    def text(i, source):
        written = prose(f"{source} {i}", 80)
        written = written.upper() if source == "notices" else written
        return written if i % 20 else written.replace(" ", " #%& ")

    rows = [(i, text(i, source), "en", source) for source, count in (("web", 400), ("notices", 240)) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {}
    for times in (1, 5):
        found = outliers.judge_texts(docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(times)))), f"{scratch}/{times}")
        kept[times] = {(row.source, row.doc_id, row.kept) for row in found.collect()}
    assert kept[1] == kept[5]
    assert all(verdict == (number % 20 != 0) for _, number, verdict in kept[1])
