"""What fitting the toxicity classifier holds outside the executors."""

import tracemalloc

from drivelab.llm import toxicity


def test_fit_holds_only_the_ngrams_that_tell_classes_apart(spark):
    # Made-up words: "bad" marks toxic texts, all others are each text's own.
    texts = [(d, " ".join(["bad" if d % 2 else "good", *(f"{chr(97 + d % 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}xyz" for k in range(400))]))
             for d in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(d, d % 2) for d, _ in texts], "doc_id long, toxic int")
    tracemalloc.start()
    try:
        model = toxicity.fit(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16 << 20
    log_odds = model.scorer()
    assert log_odds("bad") > log_odds("good")
