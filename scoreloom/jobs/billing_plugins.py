"""Billing plugins: a transform that truncates codes to their category, and a model that predicts a rate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.payloads import Payload
from scoreloom.models.regression import exponential, regression
from scoreloom.operators.transforms import ElementWise
from scoreloom.plugins import Plugins


def register(plugins: Plugins) -> None:
    """Register this module's transform and model with `plugins`."""
    plugins.transforms.register(
        "tidy_codes",
        ElementWise(lambda diagnoses: (diagnoses.map_elements(_category), None)),
    )
    plugins.models.register("site_model", regression(exponential))


def _category(diagnosis: Payload) -> Column:
    return F.struct(F.substring(diagnosis.member("code").text(), 1, 3).alias("code"))
