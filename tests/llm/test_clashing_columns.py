"""Operators that keep their input's columns, on rows whose extra columns have the names that they use themselves."""

from pyspark.sql import functions as F

from starling.llm import mixing, personal_data, simhash

EXTRA = ["a.b", "a`b", "copy", "row", "place", "id", "document", "_row", "_place", "_mix_before", "_mix_place", "print", "member", "kept"]


def test_extra_columns_come_through(spark, documents):
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(6)]
    docs = documents([*texts, texts[0], None, "", None]).select("*", *(F.lit(i).alias(name) for i, name in enumerate(EXTRA)))
    single = simhash.keep_one_of_each_group(docs)
    assert single.columns == docs.columns and sorted(r["doc_id"] for r in single.collect()) == [0, 1, 2, 3, 4, 5, 7]
    masked = personal_data.without_personal_data(docs)
    mixed = mixing.mix_sources(masked)
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "copies", "taken"]
    copies = mixing.emit_copies(mixed).collect()
    assert copies and all(tuple(r)[5:7] == (0, 1) and r["row"] == 3 and r["_mix_before"] == 9 for r in copies)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
