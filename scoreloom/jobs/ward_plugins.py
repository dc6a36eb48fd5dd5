"""Ward plugins: a transform that normalizes codes to the dictionary format and a model that outputs a probability."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.payloads import Payload
from scoreloom.models.regression import logistic, regression
from scoreloom.operators.transforms import ElementWise
from scoreloom.plugins import Plugins


def register(plugins: Plugins) -> None:
    """Register this module's transform and model with `plugins`."""
    plugins.transforms.register(
        "tidy_codes",
        ElementWise(
            lambda diagnoses: (diagnoses.map_elements(_normalize_diagnosis), None)
        ),
    )
    plugins.models.register("site_model", regression(logistic))


def _normalize_diagnosis(diagnosis: Payload) -> Column:
    code = F.translate(
        diagnosis.member("code").text(),
        string.ascii_lowercase + ". ",
        string.ascii_uppercase,
    )
    return F.struct(code.alias("code"))
