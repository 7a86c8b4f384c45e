"""The corpus pipeline, stage by stage, on documents with one planted fault each."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.samples import words


def planted(spark, folder: str) -> dict[str, list[int]]:
    """Write made-up documents and labels to ``folder``; return the ids of each kind."""
    clean = ["\n".join(" ".join(words(1000 * i + k, 20)) for k in range(8)) for i in range(60)]
    footer, passage = "All rights are kept by this site", " ".join(words(77, 70))
    texts = [(f"{text}\n{footer}", f"site{i % 12}") for i, text in enumerate(clean[:40])]
    texts += [(text, "site1") for text in clean[40:]]
    texts += [(clean[50].replace(clean[50].split()[3], "changed", 1), "site2")]
    texts += [(" ".join([*words(9000 + i, 60), passage, *words(9100 + i, 60)]), "site3") for i in range(2)]
    texts += [("too short", "site4"), (" ".join(["again and again"] * 40), "site5"), (None, "site6"), ("", None)]
    rows = [(i, text, None, site, None) for i, (text, site) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return {"footer": [*range(40)], "clean": [*range(40, 60)], "copy": [60], "passage": [61, 62], "junk": [63, 64, 65, 66]}


def test_every_stage_does_its_part(spark, tmp_path):
    kinds = planted(spark, str(tmp_path))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_rules", "line_dedup", "near_duplicates", "substring_dedup", "packing"]
    left = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = os.path.join(tmp_path, f"stage{number}")
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = {r.doc_id: r.text for r in docs.collect()}

    good = {i: t for i, t in before.items() if i not in kinds["junk"]}
    assert left["quality_rules"] == good
    without_footer = {i: t.rsplit("\n", 1)[0] if i in kinds["footer"] else t for i, t in good.items()}
    assert left["line_dedup"] == without_footer
    gone = without_footer.keys() - left["near_duplicates"].keys()
    assert len(gone) == 1 and gone <= {50, 60}
    first, second = kinds["passage"]
    changed = {i for i, t in left["substring_dedup"].items() if t != left["near_duplicates"][i]}
    assert changed == {second}
    assert len(left["substring_dedup"][second].split()) == 120 and len(left["substring_dedup"][first].split()) == 190

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert packed
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(packed)
