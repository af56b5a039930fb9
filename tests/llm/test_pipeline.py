"""All pipeline stages over small tables with one planted case for each stage.  The password is made up."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.brute import documents


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(80))
    texts = [prose() for _ in range(40)]
    passage = prose()[:200]
    texts += [texts[0], prose() + " " + passage, prose() + " password=hunter22 end", None, ""]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == set(range(45)) - {40, 41, 44}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == 42), key=lambda r: r.start))
    text = tokenizer.decode([int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids) - 4, 4)])
    assert "hunter22" not in text and "secret" in text
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
