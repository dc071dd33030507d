"""Model fitting with MLlib: centred PCA, L2 logistic regression, boosted trees.

* PCA: the mean of the training rows is removed (no scaling) and the five
  leading axes of their sample covariance are kept; each axis is signed so
  that its largest-magnitude loading is positive.  Only the d x k axes and
  d means reach the driver.
* Logistic regression minimises 0.5*|w|^2 + C * sum(log-loss) with an
  unpenalised intercept and unscaled inputs, by damped Newton steps.  Each
  step is one distributed sum of gradient and Hessian.
* Boosted trees: MLlib's first-order gradient-boosted trees, configured like
  the usual booster defaults (100 trees, depth 6, learning rate 0.3).  They
  are not a second-order booster, so predictions differ from one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
LABEL = "label"

# Default strength of the logistic regression: inverse L2 strength C.
DEFAULT_C = 10.0
# Defaults of the boosted trees.
DEFAULT_TREES = 100
DEFAULT_DEPTH = 6
DEFAULT_LEARNING_RATE = 0.3
DEFAULT_BINS = 256
DEFAULT_PCA_COMPONENTS = 5
# A boosted fit runs some 900 short jobs over the training rows, one task per partition: one partition per core, or
# more if that would give a task more rows than this.
BOOSTING_ROWS_PER_TASK = 1_000_000


def positive_probability(col: str = "probability"):
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


def with_class(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """prediction = 1 when probability > threshold."""
    return df.withColumn("prediction", (F.col("probability") > threshold).cast("int"))


@dataclass
class PcaFit:
    """Training mean, signed axes (d x k) and eigenvalues of a centred PCA."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    signs: np.ndarray
    scaler: object
    pca: object

    def project(self, df: DataFrame, features: str = FEATURES, prefix: str = "pc") -> DataFrame:
        """Columns pc1..pck: (features - training mean) dotted with each signed axis."""
        centred = self.scaler.transform(df)
        projected = self.pca.transform(centred)
        arr = vector_to_array(F.col("_pca"))
        signs = self.signs
        return projected.select(
            *[c for c in df.columns],
            *[(arr[i] * float(signs[i])).alias(f"{prefix}{i + 1}") for i in range(self.axes.shape[1])],
        )


def fit_pca(train: DataFrame, k: int = DEFAULT_PCA_COMPONENTS, features: str = FEATURES) -> PcaFit:
    """Centre on the training mean (no scaling) and fit the k leading principal axes."""
    scaler = StandardScaler(inputCol=features, outputCol="_centred", withMean=True, withStd=False).fit(train)
    centred = scaler.transform(train)
    pca = PCA(k=k, inputCol="_centred", outputCol="_pca").fit(centred)
    raw_axes = pca.pc.toArray()  # d x k, bounded by the predictor count
    signs = np.array([1.0 if raw_axes[np.argmax(np.abs(raw_axes[:, j])), j] >= 0 else -1.0 for j in range(k)])
    axes = raw_axes * signs
    # Eigenvalues: explained-variance shares times the total sample variance.
    var = centred.select(Summarizer.variance(F.col("_centred")).alias("v")).first()["v"].toArray()
    variances = np.asarray(pca.explainedVariance.toArray()) * float(np.sum(var))
    return PcaFit(
        mean=np.asarray(scaler.mean.toArray()),
        axes=axes,
        variances=variances,
        signs=signs,
        scaler=scaler,
        pca=pca,
    )


@dataclass
class LogisticFit:
    """Coefficients and intercept of an L2 logistic regression, scored with native expressions."""

    coefficients: np.ndarray
    intercept: float
    newton_steps: int = 0

    def margin_of(self, arr):
        """w.x + b for an array column `arr` of the predictors."""
        total = F.lit(float(self.intercept))
        for i, w in enumerate(self.coefficients):
            if w != 0.0:
                total = total + arr[i] * float(w)
        return total

    def transform(self, df: DataFrame, features: str = FEATURES) -> DataFrame:
        """Adds `probability`: 1 / (1 + exp(-(w.x + b)))."""
        with_x = df.withColumn("_x", vector_to_array(F.col(features)))
        prob = 1.0 / (1.0 + F.exp(-self.margin_of(F.col("_x"))))
        return with_x.withColumn("probability", prob).drop("_x")


def _objective_sums(rows: DataFrame, thetas: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Log-loss, gradient and Hessian of several fits, each at its own `theta` (intercept last), in one pass.

    Fit k takes the rows `x`, `y` whose `part` is below k.  Every task adds up its own rows and Spark adds up
    the tasks, so the driver gets one matrix per fit.
    """
    d = len(next(iter(thetas.values())))
    size = 1 + d + d * d

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {k: np.zeros(size) for k in thetas}
        for batch in batches:
            every_y, part = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            every_x = np.column_stack([batch.column(0).flatten().to_numpy().reshape(len(every_y), d - 1), np.ones(len(every_y))])
            for k, theta in thetas.items():
                x, y = every_x[part < k], every_y[part < k]
                margin = x @ theta
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                total[k][0] += np.sum(np.logaddexp(0, margin) - y * margin)
                total[k][1 : d + 1] += x.T @ (p - y)
                total[k][d + 1 :] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
        for k, sums in total.items():
            columns = [pa.array(np.full(size, k)), pa.array(np.arange(size)), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["fit", "i", "value"])

    sums = rows.mapInArrow(run, "fit long, i long, value double").groupBy("fit", "i").agg(F.sum("value").alias("value")).toArrow()
    fit, i, value = (sums[c].to_numpy() for c in ("fit", "i", "value"))
    total = {k: np.zeros(size) for k in thetas}
    for k in thetas:
        total[k][i[fit == k]] = value[fit == k]
    return {k: (t[0], t[1 : d + 1], t[d + 1 :].reshape(d, d)) for k, t in total.items()}


def fit_logistic_by_part(rows: DataFrame, n_predictors: int, fits: list[int], c: float = DEFAULT_C, max_steps: int = 100) -> dict[int, LogisticFit]:
    """L2 logistic regressions on nested parts of the rows, by damped Newton steps taken together.

    `rows` has the predictors `x` (array), the label `y` (double) and an integer `part`; fit k learns from the
    parts below k.  A step that does not lower a fit's objective is halved.  Steps end at the limit of double
    precision, whatever the number of predictors is.
    """
    penalty = np.append(np.ones(n_predictors), 0.0)

    def objectives(thetas: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
        return {
            k: (c * loss + 0.5 * penalty @ thetas[k] ** 2, c * gradient + penalty * thetas[k], c * hessian + np.diag(penalty))
            for k, (loss, gradient, hessian) in _objective_sums(rows, thetas).items()
        }

    found: dict[int, LogisticFit] = {}
    theta = {k: np.zeros(len(penalty)) for k in fits}
    now = objectives(theta) if fits else {}
    steps: dict[int, np.ndarray] = {}
    taken = dict.fromkeys(fits, 0)
    while theta:
        for k in [k for k in theta if k not in steps]:
            # Least squares also covers saturated probabilities, which leave no curvature in some direction.
            step = np.linalg.lstsq(now[k][2], now[k][1], rcond=1e-15)[0]
            taken[k] += 1
            small = np.abs(step).max() <= 1e-11 * max(1.0, np.abs(theta[k]).max())
            if small or taken[k] > max_steps:
                end = theta.pop(k) - step * small
                found[k] = LogisticFit(end[:-1], float(end[-1]), taken[k])
            else:
                steps[k] = step
        if steps:
            for k, new in objectives({k: theta[k] - step for k, step in steps.items()}).items():
                if new[0] > now[k][0] + 1e-12 * abs(now[k][0]) and np.abs(steps[k]).max() > 1e-12:
                    steps[k] = steps[k] / 2
                else:
                    theta[k], now[k] = theta[k] - steps.pop(k), new
    return found


def fit_logistic(
    train: DataFrame,
    c: float = DEFAULT_C,
    features: str = FEATURES,
    label: str = LABEL,
    n_train: int | None = None,
    max_steps: int = 100,
) -> LogisticFit:
    """L2 logistic regression with inverse strength `c` on unscaled predictors, fitted on all rows of `train`."""
    first = train.select(features).first()
    if first is None or n_train == 0:
        raise ValueError("no training rows")
    rows = train.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"), F.lit(0).alias("part"))
    return fit_logistic_by_part(rows, first[0].size, [1], c, max_steps)[1]


def fit_boosted_trees(
    train: DataFrame,
    features: str = FEATURES,
    label: str = LABEL,
    trees: int = DEFAULT_TREES,
    depth: int = DEFAULT_DEPTH,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    bins: int = DEFAULT_BINS,
    seed: int = 42,
):
    """Gradient-boosted trees (log-loss) on the training rows."""
    cores = train.sparkSession.sparkContext.defaultParallelism
    train = train.coalesce(max(cores, -(-train.count() // BOOSTING_ROWS_PER_TASK)))
    gbt = GBTClassifier(
        featuresCol=features,
        labelCol=label,
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        maxBins=bins,
        seed=seed,
        checkpointInterval=10,
        cacheNodeIds=False,
    )
    return gbt.fit(train)


def predict(model, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """Positive-class probability and 0/1 prediction for each row of `df`."""
    if isinstance(model, LogisticFit):
        scored = model.transform(df).select(*keep, "probability")
    else:
        scored = model.transform(df).select(*keep, positive_probability("probability").alias("probability"))
    return with_class(scored, threshold)
