"""Reports over the intake, approval, generation and span tables against DuckDB SQL."""

from __future__ import annotations

import pytest
from quotelens.plans import approval, intake


def test_customer_resubmissions_add_up(spark, mid_dir):
    from pyspark.sql import functions as F

    per_customer = intake.customer_resubmissions(spark, mid_dir).agg(
        F.sum("deliveries"), F.sum("duplicate_deliveries"), F.sum("conflicting_resubmissions")).first()
    classes = intake.rfq_duplicate_classes(spark, mid_dir)
    assert per_customer[0] == classes.count()
    assert per_customer[1] == classes.where("duplicate_class = 'DUPLICATE'").count()
    assert per_customer[2] == classes.where("duplicate_class = 'REVIEW_REQUIRED_DUPLICATE_CONFLICT'").count()
