"""The corpus pipeline over small tables; the insults and documents are made up for the test."""

import random

import corpus_pipeline


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    examples = [(i, prose(i, 60) + (" zzscum zzidiot" if i % 2 else "")) for i in range(100, 180)]
    item, shared = prose(1, 40), prose(2, 60)
    near = prose(3, 200).split()
    near[100] = "changed"
    docs = examples + [
        (1, prose(4, 80) + " zzidiot zzscum"), (2, prose(3, 200)), (3, " ".join(near)), (4, prose(3, 200)),
        (5, prose(5, 90) + " " + shared), (6, prose(6, 90) + " " + shared), (7, prose(7, 50) + " " + item), (8, ""), (9, None), (10, prose(8, 3000))]
    tables = {
        "documents": spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, digest string"),
        "labels": spark.createDataFrame([(i, 1, i % 2) for i, _ in examples], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {i for i, _ in examples if i % 2 == 0} | {2, 5, 6, 8, 10}
    tokens = {r.doc_id: 0 for r in pieces}
    for r in pieces:
        tokens[r.doc_id] += r.length
    assert tokens[8] == 1 and tokens[6] < 0.8 * tokens[5]  # the passage that document 5 has too is gone
