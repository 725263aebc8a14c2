"""Linear models that are fitted on Spark and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

# Ridge penalty strength as a pseudo-count of examples, so its effect shrinks with more data.
_PRIOR_EXAMPLES = 10
# Residuals below this floor are weighted equally, which avoids infinite weights on exact fits.
_ERROR_FLOOR = 0.1


def fit_residual_model(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_iterations: int = 2,
) -> Column:
    """Predict ``label_col``, the residual of a baseline estimate, from non-null ``feature_cols``.

    Emissions contain outliers that would skew an ordinary least-squares fit, so this uses
    iteratively reweighted least squares (IRLS): inverse-error weights approximate a least absolute
    error fit. Rows with a null label are ignored, and ``examples`` is scanned once per iteration.
    """
    labelled = examples.filter(f"{label_col} IS NOT NULL")
    correction = lit(0.0)
    count, mean, stddev = labelled.selectExpr(
        "count(*)", f"avg({label_col})", f"stddev({label_col})"
    ).first()
    if not stddev:
        # The labels have no variance for the features to explain.
        return lit((mean or 0.0) * count / (count + _PRIOR_EXAMPLES))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labelled)
    penalty = stddev * _PRIOR_EXAMPLES / count
    estimator = LinearRegression(
        labelCol=label_col, weightCol="weight", solver="normal", regParam=penalty
    )
    for _ in range(num_iterations):
        error = greatest(F.abs(col(label_col) - correction), lit(_ERROR_FLOOR))
        model = estimator.fit(vectors.withColumn("weight", 1 / error))
        terms = [
            f"{float(w)!r}D * {name}"
            for w, name in zip(model.coefficients, feature_cols)
        ]
        correction = expr(" + ".join([f"{model.intercept!r}D", *terms]))
    return correction
