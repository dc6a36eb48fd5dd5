"""Tests for PMML scoring against hand-calculated expected values."""

import math

import pytest

from scoreloom.frames import materialize
from scoreloom.jobs.assessments import score_pmml_any_model
from scoreloom.jobs.assessments_sql import SCORE_PMML_REGRESSION
from scoreloom.models.features import with_features
from scoreloom.models.pmml import PmmlModel
from scoreloom.operators.scoring import try_score
from tests.helpers import make_records

FIELDS = """<DataDictionary><DataField name="unit" dataType="string"/>
    <DataField name="y" dataType="string"><Value value="no"/><Value value="yes"/></DataField></DataDictionary>"""
TARGET = '<MiningSchema><MiningField name="y" usageType="target"/></MiningSchema>'


def document(model):
    return f'<PMML xmlns="http://www.dmg.org/PMML-4_4">{FIELDS}{model}</PMML>'


def scores(spark, model, payloads, category=None):
    records = make_records(spark, [("k", payload) for payload in payloads])
    scored = try_score(records, PmmlModel(document(model), category), "m")
    return [row.data.score for row in scored.orderBy("seq").collect()]


def sigmoid(z):
    return 1 / (1 + math.exp(-z))


def less_than_predicate(field, value):
    return f'<SimplePredicate field="{field}" operator="lessThan" value="{value}"/>'


def stump(low_score, high_score, attributes=""):
    return f"""<TreeModel functionName="regression" {attributes}><Node score="9" defaultChild="low"><True/>
        <Node id="low" score="{low_score}">{less_than_predicate("x", 5)}</Node>
        <Node id="high" score="{high_score}"><True/></Node></Node></TreeModel>"""


def ensemble(method, *segments, extra=""):
    segments_xml = "".join(
        f'<Segment weight="{weight}">{segment}</Segment>'
        for weight, segment in enumerate(segments, start=1)
    )
    return f"""<MiningModel functionName="regression">{extra}
        <Segmentation multipleModelMethod="{method}">{segments_xml}</Segmentation></MiningModel>"""


def test_regression_with_imputation_exponents_categoricals_and_interactions(spark):
    model = """<RegressionModel functionName="regression" normalizationMethod="softmax">
        <MiningSchema><MiningField name="x"/><MiningField name="w" missingValueReplacement="3"/></MiningSchema>
        <RegressionTable intercept="-5"><Extension/>
            <NumericPredictor name="x" coefficient="1"/><NumericPredictor name="x" exponent="2" coefficient="0.5"/>
            <CategoricalPredictor name="unit" value="it's \\ ${x}" coefficient="-1"/>
            <PredictorTerm coefficient="0.1"><FieldRef field="x"/><FieldRef field="w"/></PredictorTerm>
        </RegressionTable></RegressionModel>"""
    payloads = [
        {"x": 2},
        {"x": 2, "w": 0, "unit": "it's \\ ${x}"},
        {"w": 1},
        {"x": 2, "w": "3"},
        [],
    ]
    assert scores(spark, model, payloads) == pytest.approx(
        [sigmoid(-0.4), sigmoid(-2), None, None, None]
    )


@pytest.mark.parametrize("method", ["softmax", "logit"])
def test_classifier_scores_target_category(spark, method):
    model = f"""<RegressionModel functionName="classification" normalizationMethod="{method}">{TARGET}
        <RegressionTable intercept="1" targetCategory="no"/><RegressionTable intercept="0" targetCategory="yes"/>
        </RegressionModel>"""
    assert scores(spark, model, [{}]) + scores(
        spark, model, [{}], "no"
    ) == pytest.approx([sigmoid(-1), sigmoid(1)])


@pytest.mark.parametrize(
    ("strategy", "if_missing"),
    [("none", 2), ("lastPrediction", 9), ("nullPrediction", None), ("defaultChild", 1)],
)
def test_tree_applies_missing_value_strategy(spark, strategy, if_missing):
    model = stump(1, 2, f'missingValueStrategy="{strategy}"')
    assert scores(spark, model, [{"x": 4}, {"x": 5}, {}, {"x": "4"}]) == [
        1,
        2,
        if_missing,
        None,
    ]


def test_classification_tree_with_set_and_compound_predicates(spark):
    model = f"""<TreeModel functionName="classification">{TARGET}<Node><True/>
        <Node score="no"><CompoundPredicate booleanOperator="and">{less_than_predicate("x", 5)}
            <SimpleSetPredicate field="unit" booleanOperator="isIn"><Array type="string">A "B 2"</Array>
            </SimpleSetPredicate></CompoundPredicate>
            <ScoreDistribution value="no" recordCount="3"/><ScoreDistribution value="yes" recordCount="1"/></Node>
        <Node score="yes"><SimplePredicate field="x" operator="isMissing"/></Node></Node></TreeModel>"""
    assert scores(
        spark, model, [{"x": 1, "unit": "B 2"}, {"unit": "A"}, {"x": 1, "unit": "B"}]
    ) == [0.25, 1.0, None]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("sum", [11, 20]),
        ("average", [5.5, 20]),
        ("weightedAverage", [7, 20]),
        ("selectFirst", [1, 20]),
    ],
)
def test_ensemble_uses_only_matching_segments(spark, method, expected):
    model = ensemble(
        method, less_than_predicate("x", 7) + stump(1, 2), "<True/>" + stump(10, 20)
    )
    assert scores(spark, model, [{"x": 0}, {"x": 8}]) == expected


def test_model_chain_applies_link_function_to_boosted_trees(spark):
    output_xml = """<Output><OutputField name="raw"/></Output>
        <Targets><Target rescaleFactor="0.01" rescaleConstant="-1"/></Targets>"""
    boosted_trees = ensemble("sum", *["<True/>" + stump(1, 2)] * 200, extra=output_xml)
    link_model = """<RegressionModel functionName="regression" normalizationMethod="logit">
        <LocalTransformations><DerivedField name="half">
            <Apply function="/"><FieldRef field="raw"/><Constant>2</Constant></Apply>
        </DerivedField></LocalTransformations>
        <RegressionTable intercept="0"><NumericPredictor name="half" coefficient="1"/></RegressionTable>
        </RegressionModel>"""
    model = ensemble("modelChain", "<True/>" + boosted_trees, "<True/>" + link_model)
    assert scores(spark, model, [{"x": 0}, {"x": 8}]) == pytest.approx(
        [sigmoid(0.5), sigmoid(1.5)]
    )


def test_majority_vote_uses_predicted_classes_not_probabilities(spark):
    def make_tree_segment(predicted_class):
        return f"""<True/><TreeModel functionName="classification"><Node score="{predicted_class}"><True/>
            <ScoreDistribution value="yes" recordCount="1"/><ScoreDistribution value="no" recordCount="1"/>
            </Node></TreeModel>"""

    trees = [
        make_tree_segment(predicted_class)
        for predicted_class in ("yes", "no", "no", "no")
    ]
    assert scores(spark, ensemble("majorityVote", *trees, extra=TARGET), [{}]) == [0.25]
    assert scores(
        spark, ensemble("weightedMajorityVote", *trees, extra=TARGET), [{}]
    ) == [0.1]


def test_generalized_linear_model(spark):
    model = """<GeneralRegressionModel functionName="regression" modelType="generalizedLinear" linkFunction="log">
        <FactorList><Predictor name="unit"/></FactorList>
        <PPMatrix><PPCell parameterName="p1" predictorName="x" value="2"/>
            <PPCell parameterName="p2" predictorName="x" value="1"/>
            <PPCell parameterName="p2" predictorName="unit" value="A"/></PPMatrix>
        <ParamMatrix><PCell parameterName="p0" beta="1"/><PCell parameterName="p1" beta="0.5"/>
            <PCell parameterName="p2" beta="-1"/></ParamMatrix></GeneralRegressionModel>"""
    payloads = [{"x": 2, "unit": "A"}, {"x": 2, "unit": "B"}, {"unit": "A"}]
    assert scores(spark, model, payloads) == pytest.approx(
        [math.exp(1), math.exp(3), None]
    )


def test_scorecard_model(spark):
    model = f"""<Scorecard functionName="regression" initialScore="100"><Characteristics><Characteristic>
        <Attribute partialScore="5">{less_than_predicate("x", 5)}</Attribute><Attribute partialScore="-5"><True/></Attribute>
        </Characteristic></Characteristics></Scorecard>"""
    assert scores(spark, model, [{"x": 1}, {}]) == [105, 95]


@pytest.mark.parametrize(
    ("treatment", "expected"),
    [
        ("", [1, 1, 6, None, None, None]),
        ('invalidValueTreatment="asIs"', [1, 1, 6, 8, 11, -2]),
        ('invalidValueTreatment="asMissing"', [1, 1, 6, 1, 1, 1]),
        (
            'invalidValueTreatment="asValue" invalidValueReplacement="2"',
            [1, 1, 6, 3, 3, 3],
        ),
        (
            'invalidValueTreatment="asIs" outliers="asExtremeValues" lowValue="1" highValue="6"',
            [1, 1, 6, 7, 7, 2],
        ),
        (
            'invalidValueTreatment="asIs" outliers="asMissingValues" lowValue="1" highValue="7"',
            [1, 1, 6, 8, 1, 1],
        ),
    ],
)
def test_applies_declared_missing_invalid_and_outlier_treatments(
    spark, treatment, expected
):
    pmml_xml = f"""<PMML><DataDictionary><DataField name="x" dataType="double">
            <Interval closure="closedOpen" leftMargin="0" rightMargin="10"/>
            <Value value="-999" property="missing"/><Value value="7" property="invalid"/></DataField></DataDictionary>
        <RegressionModel functionName="regression">
            <MiningSchema><MiningField name="x" missingValueReplacement="0" {treatment}/></MiningSchema>
            <RegressionTable intercept="1"><NumericPredictor name="x" coefficient="1"/></RegressionTable>
        </RegressionModel></PMML>"""
    records = make_records(spark, [("k", {"x": x}) for x in (None, -999, 5, 7, 10, -3)])
    assert [
        row.data.score
        for row in try_score(records, PmmlModel(pmml_xml), "m").orderBy("seq").collect()
    ] == expected


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (
            f"""<RegressionModel functionName="classification" normalizationMethod="softmax">{TARGET}
            <RegressionTable targetCategory="yes"><NumericPredictor name="x" coefficient="900"/></RegressionTable>
            <RegressionTable targetCategory="no"/></RegressionModel>""",
            [(0.5, "no"), (1.0, "yes"), (1.0, "no"), None, None],
        ),
        (
            f"""<TreeModel functionName="classification">{TARGET}<Node><True/>
            <Node score="yes"><SimplePredicate field="x" operator="greaterThan" value="0"/>
                <ScoreDistribution value="no" recordCount="3"/><ScoreDistribution value="yes" recordCount="1"/></Node>
            <Node><SimplePredicate field="x" operator="lessThan" value="0"/>
                <ScoreDistribution value="no" recordCount="1"/><ScoreDistribution value="yes" recordCount="4"/></Node>
            </Node></TreeModel>""",
            [None, (0.25, "yes"), (0.8, "yes"), None, None],
        ),
    ],
    ids=["softmax", "tree"],
)
def test_classifier_predicts_class_and_probability(spark, model, expected):
    df, features = with_features(
        make_records(spark, [("k", {"x": x}) for x in (0, 1, -1, None, "text")]), "data"
    )
    predictions = (
        df.orderBy("seq").select(PmmlModel(document(model)).predict(features)).collect()
    )
    assert [row[0] and tuple(row[0]) for row in predictions] == expected


def test_feature_shared_by_multiple_trees_is_extracted_once(spark):
    model = ensemble(
        "sum", *[f"<True/>{stump(1, 2, 'missingValueStrategy="defaultChild"')}"] * 5
    )
    records = materialize(make_records(spark, [("k", {"x": 1})]))
    plan = (
        PmmlModel(document(model))
        .evaluate(records)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("[x]") == 1
    assert scores(spark, model, [{"x": 1}, {"x": 7}, {}, {"x": "7"}]) == [
        5,
        10,
        5,
        None,
    ]
