"""PMML models compiled to Spark SQL expressions, so scoring needs no model server or Python workers.

Supports regression models, generalized linear models, trees, scorecards and ensembles of these. A classifier returns
the probability of one category or predicts the most likely one. Documents that use any other PMML feature are rejected
rather than partially evaluated.
"""

from __future__ import annotations

import copy
import shlex
from collections.abc import Callable, Iterable, Mapping
from typing import Any
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload
from scoreloom.models.base import Model
from scoreloom.models.features import (
    Features,
    densify_features,
    sql_number,
    sql_string,
    sql_sum,
    with_features,
)

# Resolves a field name to the SQL expression for its value.
Scope = Callable[[str], str]

_LOGISTIC = "1 / (1 + exp(-{z}))"
_PLAIN_NORMALIZATIONS = {
    "none": "{z}",
    "exp": "exp({z})",
    "logit": _LOGISTIC,
    "softmax": _LOGISTIC,
}
_NORMALIZATIONS = {
    **_PLAIN_NORMALIZATIONS,
    "cloglog": "1 - exp(-exp({z}))",
    "loglog": "exp(-exp(-{z}))",
    "cauchit": "0.5D + atan({z}) / pi()",
}
# Maps general regression link functions to the equivalent normalization methods.
_LINKS = {
    "identity": "none",
    "log": "exp",
    "logit": "logit",
    "cloglog": "cloglog",
    "loglog": "loglog",
}
_COMPARISONS = {
    "equal": "=",
    "notEqual": "<>",
    "lessThan": "<",
    "lessOrEqual": "<=",
    "greaterThan": ">",
    "greaterOrEqual": ">=",
}
_FUNCTIONS = {
    "+": "({} + {})",
    "-": "({} - {})",
    "*": "({} * {})",
    "/": "try_divide({}, {})",
    "pow": "pow({}, {})",
    **{name: name + "({})" for name in ("abs", "exp", "ln", "log10", "sqrt")},
}
_INTERVAL_OPERATORS = {
    "openOpen": (">", "<"),
    "openClosed": (">", "<="),
    "closedOpen": (">=", "<"),
    "closedClosed": (">=", "<="),
}
_PREDICATES = (
    "True",
    "False",
    "SimplePredicate",
    "SimpleSetPredicate",
    "CompoundPredicate",
)


class UnsupportedPmmlError(ValueError):
    """Raised when a document is malformed or uses an unsupported PMML feature."""


class PmmlModel(Model):
    """The first model in a PMML document.

    A classifier scores the probability of `category`, which defaults to the last value of its target field. If
    `validate` is set, values declared missing or invalid are handled as the document specifies; by default, an invalid
    value results in a null score.
    """

    def __init__(
        self, document: str, category: str | None = None, validate: bool = True
    ):
        try:
            self._root = _parse_document(document)
            self._model = _find_model(self._root)
            self.kind = self._model.tag
            self._category = category or (self._categories() or ["1"])[-1]
            self._text_fields = {
                field.get("name")
                for field in self._root.iter("DataField")
                if field.get("dataType") == "string"
            }
            self._declared = {
                field.get("name"): field
                for field in self._root.iter("DataField")
                if validate
            }
            self._rejecting: set[str] = set()
            self._check_category()
            used_fields = self._used_fields()
        except UnsupportedPmmlError:
            raise
        except (
            ElementTree.ParseError,
            AttributeError,
            LookupError,
            TypeError,
            ValueError,
        ) as error:
            raise UnsupportedPmmlError(f"malformed document: {error!r}") from error
        self.numeric_fields = sorted(used_fields - self._text_fields)
        self.text_fields = sorted(used_fields & self._text_fields)

    @classmethod
    def from_parameters(cls, parameters: Mapping[str, Any]) -> PmmlModel:
        """Build the model from the parameters `document` and, optionally, `category` and `validate`."""
        return cls(**parameters)

    @property
    def is_plain_regression(self) -> bool:
        """Whether the model is a single regression table of numeric predictors with a linear, log or logit link."""
        tables = self._model.findall("RegressionTable")
        return (
            self.kind == "RegressionModel"
            and len(tables) == 1
            and all(predictor.tag == "NumericPredictor" for predictor in tables[0])
            and self._model.get("normalizationMethod", "none") in _PLAIN_NORMALIZATIONS
        )

    def score(self, features: Features, text_column: str | None = None) -> Column:
        """Return the score, or null if the model has no prediction or a numeric field is not a finite number.

        `text_column` names a column built by `text_values` and is required if the model has text fields.
        """

        def resolve_field(name: str) -> str:
            return (
                f"{text_column}[{sql_string(name)}]"
                if name in self._text_fields
                else features.value_sql(name)
            )

        # The SQL lambda also prevents whole-stage codegen, which would generate a method too large to compile.
        numeric_sql = ", ".join(["0D", *map(features.value_sql, self.numeric_fields)])
        is_valid = F.expr(
            f"forall(array({numeric_sql}), number -> number IS NULL OR abs(number) < double('inf'))"
        )
        for name in self._rejecting:
            is_valid &= ~F.expr(
                self._is_invalid(name, self._unless_missing(name, resolve_field(name)))
            )
        score = F.expr(
            f"nanvl(double({self._model_sql(self._model, resolve_field)}), double(NULL))"
        )
        return F.when(F.col(features.column).isNotNull() & is_valid, score)

    def predict(self, features: Features, text_column: str | None = None) -> Column:
        """Return a `score`/`label` struct: for a classifier, the probability and predicted class (first on ties)."""
        return variants.bind(
            self.best_candidate(features, text_column), self.prediction_of
        )

    def best_candidate(
        self, features: Features, text_column: str | None = None
    ) -> Column:
        """Build the expensive part of `predict`: compiled as its own column, interpreted in a lambda or generator."""
        if not self._is_classifier:
            return self.score(features, text_column)

        def score_category(index: int, category: str) -> Column:
            model = copy.copy(self)
            model._category = category
            score = model.score(features, text_column).alias("score")
            rank_and_label = F.lit(-index).alias("rank"), F.lit(category).alias("label")
            if self.kind != "TreeModel":
                return F.struct(score, *rank_and_label)
            model._model = _to_hard_voting_tree(self._model)
            return F.struct(
                model.score(features, text_column).alias("preference"),
                *rank_and_label,
                score,
            )

        return F.array_max(
            F.array(
                *(
                    score_category(*item)
                    for item in enumerate(self._categories() or [self._category])
                )
            )
        )

    def prediction_of(self, candidate: Column) -> Column:
        """Convert a `best_candidate` result to the struct returned by `predict`."""
        if not self._is_classifier:
            return F.struct(
                candidate.alias("score"), F.lit(None).cast("string").alias("label")
            )
        has_prediction = candidate[
            "preference" if self.kind == "TreeModel" else "score"
        ].isNotNull()
        return F.when(
            has_prediction,
            F.struct(
                candidate["score"].alias("score"), candidate["label"].alias("label")
            ),
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        features_df, features = densify_features(
            *with_features(df, "data", self.numeric_fields), self.numeric_fields
        )
        return (
            features_df.withColumn(
                "_texts", text_values(Payload.of(df), self.text_fields)
            )
            .withColumn("score", self.score(features, "_texts"))
            .withColumn("details", F.struct(F.lit(self.kind).alias("model type")))
            .withColumn(
                "problem",
                F.expr(
                    "if(score IS NULL, 'a needed feature is missing or no number', NULL)"
                ),
            )
            .drop(features.column, "_texts")
        )

    @property
    def _is_classifier(self) -> bool:
        return (
            self._model.get("functionName") == "classification"
            and not self.is_plain_regression
        )

    def _categories(self) -> list[str]:
        fields = self._model.findall("MiningSchema/MiningField")
        target_names = {
            field.get("name")
            for field in fields
            if field.get("usageType") in ("predicted", "target")
        }
        target_fields = [
            field
            for field in self._root.iter("DataField")
            if field.get("name") in target_names
        ]
        return [
            value for field in target_fields for value in _field_values(field, "valid")
        ]

    def _check_category(self) -> None:
        attribute_by_tag = {
            "Value": "value",
            "ScoreDistribution": "value",
            "Node": "score",
        }
        categories = {
            element.get(attribute_by_tag.get(element.tag, "targetCategory"))
            for element in self._root.iter()
        }
        if self._is_classifier and self._category not in categories:
            raise UnsupportedPmmlError(
                f"the classifier has no category {self._category!r}; name the one to score"
            )

    def _used_fields(self) -> set[str]:
        """Collect the model's input fields by translating it to SQL once, which also detects unsupported features."""
        used_fields = set()

        def track_field(name: str) -> str:
            used_fields.add(name)
            return "NULL"

        self._model_sql(self._model, track_field)
        for field in self._model.findall("MiningSchema/MiningField"):
            if (
                field.get("usageType", "active") == "active"
                and field.get("name") in self._declared
            ):
                self._scope_of(self._model, track_field)(field.get("name"))
        return used_fields

    def _model_sql(self, model: Element, outer_scope: Scope) -> str:
        builders = {
            "RegressionModel": self._regression,
            "GeneralRegressionModel": self._general_regression,
            "TreeModel": lambda tree, scope: self._node(tree.find("Node"), tree, scope),
            "Scorecard": self._scorecard,
            "MiningModel": self._ensemble,
        }
        result = _lookup_supported(builders, model.tag, "model")(
            model, self._scope_of(model, outer_scope)
        )
        if (target := model.find("Targets/Target")) is None:
            return result
        if unsupported := {"min", "max", "castInteger"} & set(target.attrib):
            raise UnsupportedPmmlError(
                f"unsupported target attributes {sorted(unsupported)}"
            )
        factor = target.get("rescaleFactor", 1)
        constant = target.get("rescaleConstant", 0)
        return f"({result} * {sql_number(factor)} + {sql_number(constant)})"

    def _scope_of(self, model: Element, outer_scope: Scope) -> Scope:
        """Build a scope for `model` that computes derived fields and handles invalid, outlier and missing values."""
        mining_fields = {
            field.get("name"): field
            for field in model.findall("MiningSchema/MiningField")
        }
        shared = (
            self._root.findall("TransformationDictionary/DerivedField")
            if model is self._model
            else []
        )
        derived = {
            field.get("name"): field[0]
            for field in shared + model.findall("LocalTransformations/DerivedField")
        }

        def resolve_field(name: str) -> str:
            if name in derived:
                return self._expression(derived[name], resolve_field)
            attributes = mining_fields[name].attrib if name in mining_fields else {}
            value = outer_scope(name)
            if model is self._model and name in self._declared:
                value = self._validated(
                    name, self._unless_missing(name, value), attributes
                )
            if (outliers := attributes.get("outliers", "asIs")) != "asIs":
                low, high = map(
                    sql_number,
                    (
                        attributes.get("lowValue", "-inf"),
                        attributes.get("highValue", "inf"),
                    ),
                )
                replacements = _lookup_supported(
                    {"asExtremeValues": (low, high), "asMissingValues": ("NULL",) * 2},
                    outliers,
                    "outliers",
                )
                value = _sql_case(
                    zip((f"{value} < {low}", f"{value} > {high}"), replacements), value
                )
            if "missingValueReplacement" not in attributes:
                return value
            return f"coalesce({value}, {self._constant(name, attributes['missingValueReplacement'])})"

        if any(
            field.get("missingValueTreatment") == "returnInvalid"
            for field in mining_fields.values()
        ):
            raise UnsupportedPmmlError(
                "unsupported missing value treatment 'returnInvalid'"
            )
        return resolve_field

    def _is_listed(self, name: str, value: str, value_property: str) -> list[str]:
        """Return a list with the SQL IN predicate for values declared 'valid', 'invalid' or 'missing', if any."""
        constants = [
            self._constant(name, literal)
            for literal in _field_values(self._declared[name], value_property)
        ]
        return [f"{value} IN ({', '.join(constants)})"] if constants else []

    def _unless_missing(self, name: str, value: str) -> str:
        return (
            f"if({checks[0]}, NULL, {value})"
            if (checks := self._is_listed(name, value, "missing"))
            else value
        )

    def _is_invalid(self, name: str, value: str) -> str | None:
        """Return SQL that is true for invalid values and false for valid or missing ones, or None if unconstrained."""
        allowed = self._is_listed(name, value, "valid")
        for interval in self._declared[name].findall("Interval"):
            left_op, right_op = _lookup_supported(
                _INTERVAL_OPERATORS, interval.get("closure"), "closure"
            )
            left = sql_number(interval.get("leftMargin", "-inf"))
            right = sql_number(interval.get("rightMargin", "inf"))
            allowed.append(f"{value} {left_op} {left} AND {value} {right_op} {right}")
        violations = self._is_listed(name, value, "invalid") + (
            [f"NOT ({' OR '.join(allowed)})"] if allowed else []
        )
        return f"(({' OR '.join(violations)}) IS TRUE)" if violations else None

    def _validated(self, name: str, value: str, attributes: Mapping[str, str]) -> str:
        if (is_invalid := self._is_invalid(name, value)) is None:
            return value
        match attributes.get("invalidValueTreatment", "returnInvalid"):
            case "asIs":
                return value
            case "returnInvalid":
                self._rejecting.add(name)
                return value
            case "asMissing":
                return f"if({is_invalid}, NULL, {value})"
            case "asValue":
                return f"if({is_invalid}, {self._constant(name, attributes['invalidValueReplacement'])}, {value})"
        raise UnsupportedPmmlError(f"unsupported treatment of invalid values of {name}")

    def _constant(self, field: str, value: str) -> str:
        return sql_string(value) if field in self._text_fields else sql_number(value)

    def _expression(self, element: Element, scope: Scope) -> str:
        if "mapMissingTo" in element.attrib or "defaultValue" in element.attrib:
            raise UnsupportedPmmlError(
                "unsupported missing value treatment in a derived field"
            )
        field = element.get("field")
        builders = {
            "FieldRef": lambda: scope(field),
            "Constant": lambda: sql_number(element.text),
            "NormDiscrete": lambda: f"double({scope(field)} = {self._constant(field, element.get('value'))})",
            "Apply": lambda: _lookup_supported(
                _FUNCTIONS, element.get("function"), "function"
            ).format(*(self._expression(argument, scope) for argument in element)),
        }
        return _lookup_supported(builders, element.tag, "expression")()

    def _predicate(self, parent: Element, scope: Scope) -> str:
        """Translate the child predicate of `parent` to SQL, where null means unknown."""
        return self._condition(
            [child for child in parent if child.tag in _PREDICATES][0], scope
        )

    def _condition(self, element: Element, scope: Scope) -> str:
        field = element.get("field")
        operator = element.get("operator") or element.get("booleanOperator")
        if element.tag in ("True", "False"):
            return element.tag
        if element.tag == "CompoundPredicate":
            operands = [self._condition(child, scope) for child in element]
            sql_by_operator = {
                "and": " AND ".join(operands),
                "or": " OR ".join(operands),
                "xor": f"({' + '.join(f'int({operand})' for operand in operands)}) % 2 = 1",
                "surrogate": f"coalesce({', '.join(operands)})",
            }
            return f"({_lookup_supported(sql_by_operator, operator, 'operator')})"
        if element.tag == "SimpleSetPredicate":
            values = ", ".join(
                self._constant(field, value)
                for value in _array_values(element.find("Array"))
            )
            return f"({scope(field)} {_lookup_supported({'isIn': 'IN', 'isNotIn': 'NOT IN'}, operator, 'operator')} ({values}))"
        if operator in ("isMissing", "isNotMissing"):
            return f"({scope(field)} IS {'NULL' if operator == 'isMissing' else 'NOT NULL'})"
        comparison = _lookup_supported(_COMPARISONS, operator, "operator")
        return f"({scope(field)} {comparison} {self._constant(field, element.get('value'))})"

    def _regression(self, model: Element, scope: Scope) -> str:
        tables = model.findall("RegressionTable")
        method = model.get("normalizationMethod", "none")
        sums = {
            table.get("targetCategory"): self._table(table, scope) for table in tables
        }
        if len(tables) > 1 and method == "softmax":
            return f"(1 / {sql_sum([f'exp({z} - {sums[self._category]})' for z in sums.values()])})"
        if len(tables) > 2:
            raise UnsupportedPmmlError(
                f"unsupported normalization {method!r} of more than two categories"
            )
        response = _lookup_supported(_NORMALIZATIONS, method, "normalization").format(
            z=sums[tables[0].get("targetCategory")]
        )
        return (
            f"({response})"
            if len(tables) == 1 or list(sums).index(self._category) == 0
            else f"(1 - ({response}))"
        )

    def _table(self, table: Element, scope: Scope) -> str:
        def compile_predictor(predictor: Element) -> str:
            name = predictor.get("name")
            exponent = float(predictor.get("exponent", 1))
            match predictor.tag:
                case "NumericPredictor":
                    return (
                        scope(name)
                        if exponent == 1
                        else f"pow({scope(name)}, {sql_number(exponent)})"
                    )
                case "CategoricalPredictor":
                    return f"double({scope(name)} <=> {self._constant(name, predictor.get('value'))})"
                case "PredictorTerm":
                    return " * ".join(
                        scope(factor.get("field")) for factor in predictor
                    )
            raise UnsupportedPmmlError(f"unsupported predictor {predictor.tag!r}")

        terms = [
            f"{sql_number(predictor.get('coefficient'))} * {compile_predictor(predictor)}"
            for predictor in table
        ]
        return sql_sum([sql_number(table.get("intercept", 0)), *terms])

    def _general_regression(self, model: Element, scope: Scope) -> str:
        cells = model.findall("ParamMatrix/PCell")
        categories = {cell.get("targetCategory") for cell in cells}
        is_simple_design = (
            model.find("FactorList/Predictor/Matrix") is None
            and "offsetVariable" not in model.attrib
        )
        if len(categories) > 1 or not is_simple_design:
            raise UnsupportedPmmlError(
                "unsupported general regression with several categories, contrasts or an offset"
            )
        links = {
            "regression": "identity",
            "generalLinear": "identity",
            "generalizedLinear": model.get("linkFunction"),
        }
        link = _lookup_supported(
            _LINKS,
            _lookup_supported(links, model.get("modelType"), "model type"),
            "link",
        )
        factors = {
            factor.get("name") for factor in model.findall("FactorList/Predictor")
        }

        def compile_predictor(cell: Element) -> str:
            name = cell.get("predictorName")
            value = cell.get("value")
            if name in factors:
                return f"double({scope(name)} = {self._constant(name, value)})"
            return f"pow({scope(name)}, {sql_number(value)})"

        terms = {
            cell.get("parameterName"): [sql_number(cell.get("beta"))] for cell in cells
        }
        for cell in model.findall("PPMatrix/PPCell"):
            terms.setdefault(cell.get("parameterName"), ["0D"]).append(
                compile_predictor(cell)
            )
        z = sql_sum(
            [
                sql_number(model.get("offsetValue", 0)),
                *(" * ".join(product) for product in terms.values()),
            ]
        )
        response = _NORMALIZATIONS[link].format(z=z)
        return (
            f"({response})"
            if categories <= {None, self._category}
            else f"(1 - ({response}))"
        )

    def _node(self, node: Element, tree: Element, scope: Scope) -> str:
        prediction = self._prediction(node, tree)
        children = node.findall("Node")
        if not children:
            return prediction
        strategy = tree.get("missingValueStrategy", "none")
        results = [self._node(child, tree, scope) for child in children]
        conditions = [self._predicate(child, scope) for child in children]
        fallback = (
            prediction
            if tree.get("noTrueChildStrategy") == "returnLastPrediction"
            else "NULL"
        )
        if strategy == "none":
            return _sql_case(zip(conditions, results), fallback)

        # The first predicate that evaluates to true or unknown (null) determines the result.
        if strategy == "defaultChild":
            is_default = [
                child.get("id") == node.get("defaultChild") for child in children
            ]
            guards = [
                " AND ".join([c, *(f"NOT {prev}" for prev in conditions[:i])])
                for i, c in enumerate(conditions)
            ]
            branches = list(zip(guards, results))
            if any(is_default):
                _, default = branches.pop(is_default.index(True))
                branches.append((f"({' OR '.join(conditions)}) IS NOT FALSE", default))
            return _sql_case(branches, fallback)
        on_unknown = _lookup_supported(
            {"lastPrediction": prediction, "nullPrediction": "NULL"},
            strategy,
            "missing value strategy",
        )
        branch_pairs = (
            ((c, r), (f"{c} IS NULL", on_unknown)) for c, r in zip(conditions, results)
        )
        return _sql_case((branch for pair in branch_pairs for branch in pair), fallback)

    def _prediction(self, node: Element, tree: Element) -> str:
        if tree.get("functionName") != "classification":
            return (
                sql_number(node.get("score"))
                if "score" in node.attrib
                else "double(NULL)"
            )
        distribution = _score_distribution(node) or (
            {node.get("score"): 1.0} if "score" in node.attrib else {}
        )
        total = sum(distribution.values())
        return (
            sql_number(distribution.get(self._category, 0.0) / total)
            if total
            else "double(NULL)"
        )

    def _scorecard(self, model: Element, scope: Scope) -> str:
        partial_scores = [
            _sql_case(
                (self._predicate(attr, scope), sql_number(attr.get("partialScore")))
                for attr in characteristic
            )
            for characteristic in model.findall("Characteristics/Characteristic")
        ]
        return sql_sum([sql_number(model.get("initialScore", 0)), *partial_scores])

    def _ensemble(self, model: Element, scope: Scope) -> str:
        method = model.find("Segmentation").get("multipleModelMethod")
        segments = model.findall("Segmentation/Segment")
        conditions = [self._predicate(segment, scope) for segment in segments]
        if method == "modelChain" and set(conditions) == {"True"}:
            return self._chain([_find_model(segment) for segment in segments], scope)
        results = [self._model_sql(_find_model(segment), scope) for segment in segments]
        if method == "selectFirst":
            return _sql_case(zip(conditions, results))
        if method.lower().endswith("majorityvote"):
            results = [self._vote(_find_model(segment), scope) for segment in segments]

        weights = [
            sql_number(segment.get("weight", 1) if method.startswith("weighted") else 1)
            for segment in segments
        ]
        total = sql_sum(
            [f"if({c}, {w} * {r}, 0D)" for c, w, r in zip(conditions, weights, results)]
        )
        mean = f"try_divide({total}, {sql_sum([f'if({c}, {w}, 0D)' for c, w in zip(conditions, weights)])})"
        sql_by_method = {"sum": total, "weightedSum": total}
        sql_by_method |= dict.fromkeys(
            ("average", "weightedAverage", "majorityVote", "weightedMajorityVote"), mean
        )
        return f"if(true IN ({', '.join(conditions)}), {_lookup_supported(sql_by_method, method, 'ensemble method')}, NULL)"

    def _vote(self, tree: Element, scope: Scope) -> str:
        """Return SQL that evaluates to 1 if the tree predicts the target category and 0 if it predicts another."""
        if tree.tag != "TreeModel" or tree.get("functionName") != "classification":
            raise UnsupportedPmmlError("only classification trees can vote")
        return self._model_sql(_to_hard_voting_tree(tree), scope)

    def _chain(self, models: list[Element], scope: Scope) -> str:
        outputs: dict[str, str] = {}

        def resolve_field(name: str) -> str:
            return outputs[name] if name in outputs else scope(name)

        for model in models[:-1]:
            result = self._model_sql(model, resolve_field)
            for field in model.findall("Output/OutputField"):
                feature = field.get("feature", "predictedValue")
                if (
                    feature not in ("predictedValue", "transformedValue")
                    or model.get("functionName") != "regression"
                ):
                    raise UnsupportedPmmlError(
                        f"unsupported output {field.get('name')!r} in a chain of models"
                    )
                outputs[field.get("name")] = (
                    self._expression(field[0], resolve_field) if len(field) else result
                )
        return self._model_sql(models[-1], resolve_field)


def text_values(payload: Payload, field_names: list[str]) -> Column:
    """Build a map column of the payload's string values for `field_names`."""
    map_args = [
        arg
        for name in field_names
        for arg in (F.lit(name), payload.member(name).text())
    ]
    return F.create_map(*map_args).cast("map<string,string>")


def _parse_document(document: str) -> Element:
    """Parse a PMML document, stripping XML namespaces and vendor extensions."""
    root = ElementTree.fromstring(document)
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    _remove_elements(root, "Extension")
    return root


def _field_values(field: Element, value_property: str) -> list[str]:
    return [
        value.get("value")
        for value in field.findall("Value")
        if value.get("property", "valid") == value_property
    ]


def _to_hard_voting_tree(tree: Element) -> Element:
    """Copy a classification tree, giving each node's class (by default its most frequent) a probability of 1."""
    voting_tree = copy.deepcopy(tree)
    for node in voting_tree.iter("Node"):
        if distribution := _score_distribution(node):
            node.attrib.setdefault("score", max(distribution, key=distribution.get))
    _remove_elements(voting_tree, "ScoreDistribution")
    return voting_tree


def _score_distribution(node: Element) -> dict[str, float]:
    entries = node.findall("ScoreDistribution")
    return {
        entry.get("value"): float(entry.get("probability", entry.get("recordCount")))
        for entry in entries
    }


def _remove_elements(root: Element, tag: str) -> None:
    for element in list(root.iter()):
        element[:] = [child for child in element if child.tag != tag]


def _find_model(parent: Element) -> Element:
    for child in parent:
        if "functionName" in child.attrib or child.tag.endswith("Model"):
            return child
    raise UnsupportedPmmlError("the document holds no model")


def _array_values(array: Element) -> list[str]:
    lexer = shlex.shlex(array.text, posix=True)
    lexer.quotes, lexer.commenters, lexer.whitespace_split = '"', "", True
    return list(lexer)


def _sql_case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {result}' for condition, result in branches)} ELSE {otherwise} END"


def _lookup_supported(
    options: Mapping[str, Any], name: str | None, description: str
) -> Any:
    if name not in options:
        raise UnsupportedPmmlError(f"unsupported {description} {name!r}")
    return options[name]
