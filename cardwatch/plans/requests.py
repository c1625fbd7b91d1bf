"""Scoring-request jobs: parse raw bodies and validate transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.runtime import recorded, stored
from cardwatch.sources import requests as rq
from cardwatch.sources.tables import score_requests


def request_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per transaction of every single or batch request."""
    return rq.parse_items(score_requests(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid or quarantined, with one rejection reason, per parsed item. Those
    rejected are recorded in the quarantine table."""
    v = rq.validate_items(rq.parse_items(score_requests(spark, data_dir)))
    checked = stored(v.select("request_id", "item_pos", "valid", "reason"), "checked-items")
    recorded(checked.where("NOT valid").drop("valid"), "quarantine", data_dir)
    return checked
