"""The corpus pipeline from documents to tokens, on rows whose fate at each stage is known."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tripflow.llm import queries


def test_each_document_meets_its_fate(spark, scratch):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(3, 8))) for _ in range(n))
    passage, copied = prose(14), prose(200)
    near = copied.split(" ")
    near[100] = "changed"
    clean = {i: prose(60 + i) for i in range(10, 30)}
    # Made up for this test.
    private = prose(40) + " write to jo@mail.example.com or call +1 (415) 555-0100 now"
    texts = {
        1: None,
        2: "too short",
        3: copied,
        4: copied,
        5: " ".join(near),
        6: f"{prose(40)} {passage} {prose(40)}",
        7: private,
        **clean,
    }
    # Columns named like the stages' own, and null ones, pass through.
    rows = [(i, t, "en" if i % 2 else None, i, None, "mine") for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, component_id long, failed_rule string")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {3, 7, *clean}
    assert all(found[i]["text"] == t for i, t in clean.items())
    assert found[7]["text"] == private.replace("jo@mail.example.com", "[EMAIL]").replace("+1 (415) 555-0100", "[PHONE]")
    assert {i: (r["n_words"], r["component_id"], r["failed_rule"]) for i, r in found.items()} == {i: (i, None, "mine") for i in found}
    assert all(r["decodes_to_text"] for r in found.values())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    for row in found.values():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == tokenizer.encode(row["text"], add_special_tokens=False).ids
