"""Jobs whose output is a composition: the whole profile, Spark ML
segmentation and the fraud rate per segment."""

from pyspark.sql import functions as F

from riskframe.plans import labels, profiling


def test_profile_has_every_section(spark, small_dir):
    out = profiling.eda_profile_report(spark, small_dir)
    sections = {r.section for r in out.select("section").distinct().collect()}
    assert sections == {"overview", "summary", "skewness", "missing", "histogram", "density", "top",
                        "correlation", "box", "outliers"}
    overview = out.filter("section = 'overview'").count()
    assert overview == 16


def test_mllib_segments_cover_clustered_customers(spark, small_dir):
    seg = labels.rfm_segments_mllib_report(spark, small_dir)
    scaled = labels.rfm_scaled_report(spark, small_dir)
    assert seg.count() == scaled.count()
    assert seg.select(F.countDistinct("cluster")).first()[0] <= 3
    assert seg.filter("is_high_risk = 1").select("cluster").distinct().count() == 1


def test_fraud_rate_by_segment_covers_all_payments(spark, small_dir):
    from riskframe.sources.tables import load

    out = labels.fraud_rate_by_segment_report(spark, small_dir)
    total = out.agg(F.sum("payments"), F.sum("fraud")).first()
    tx = load(spark, small_dir, "payments")
    assert total[0] == tx.count() and total[1] == tx.filter("FraudResult = 1").count()
