"""All texts and labels here are made up for the tests."""

import random

from epitables.llm import toxicity


def test_held_out_accuracy(spark, documents):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(1200):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(10, 40))]
        toxic = i % 3 == 0
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["grumbler", "nitwit", "blockhead", "dimwit"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    odd = [(5000, None), (5001, ""), (5002, "?!"), (5003, "nitwit " * 5000), (5000, None)]
    docs = documents(rows + odd)
    # Trained on rows without text, label or document too, and on a repeated one.
    training = labels[:800] + [(5000, 0), (5001, None), (9999, 1), labels[0]]
    model = toxicity.fit(docs, spark.createDataFrame(training, "doc_id long, toxic int"))
    scored = docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("score")).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    score = {r.doc_id: r.score for r in scored}
    right = [(score[i] >= 0.5) == bool(toxic) for i, toxic in labels[800:]]
    assert sum(right) >= 0.95 * len(right)
    assert score[5000] == score[5001] == score[5002] and score[5003] > 0.5
