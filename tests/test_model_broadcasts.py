from pyspark.sql import functions as F

from mailwinnow.models.tfidf import Tfidf
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING


def test_vocabulary_broadcast_limit_reserves_driver_memory_for_other_folds(
    spark, set_conf, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    text = F.expr("concat('common w', id, ' w', id % 7)").alias("text")
    documents = spark.range(200).select(F.col("id").alias("mail_id"), text)
    model = Tfidf().fit(documents).indexed()
    expected = sorted(model.vectors(documents).collect())
    set_conf(BROADCAST_LIMIT_SETTING, 3 * model.vocabulary.n_bytes)
    vectors = model.vectors(documents)
    vectors.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(vectors.collect()) == expected
