"""Multi-label toxicity classification with a classifier chain (Read et al., 2011) of MLlib logistic regressions.

Categories are predicted in sequence. Each model's features are the document's terms and the predicted probabilities of
the preceding categories. Training uses out-of-fold probabilities, so later models rely on them only as far as they
generalize to unseen text. Scoring is a single scan in the JVM, with no shuffle.

Most abusive terms are too rare to learn an individual weight for, especially in low-resource languages. Each model
therefore also learns a lexicon of terms that indicate its category, and uses the number of lexicon hits as a feature.
The feature is a count rather than a ratio, so padding a document does not dilute it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.llm.corpus import IdSet, bounded_sample, select_texts
from uncapped.session import run_concurrently
from uncapped.sources.scratch import materialize, scratch_scope

# A term is a run of letters and digits, or a run of other non-whitespace characters.
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
# Training vectors per task. The training set is small and each solver iteration runs a job, so use few partitions.
_EXAMPLES_PER_TASK = 8192


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. Each model selects the
    top ``max_terms`` terms by chi-squared statistic against its label. Its lexicon is the subset of those terms that
    occur in at least ``lexicon_support`` positive examples and whose positive rate is closer to 1 than to the base
    rate.
    """

    max_examples: int = 20_000
    max_terms: int = 1000
    lexicon_support: int = 3
    folds: int = 3
    penalty: float = 1e-4
    max_iterations: int = 40


class LexiconMatcher(Transformer):
    """Adds ``log_hits``, the log-scaled count of a document's distinct ``terms`` that are in the lexicon."""

    def __init__(self, lexicon: Sequence[str]):
        super().__init__()
        self.lexicon = list(lexicon)

    def _transform(self, rows: DataFrame) -> DataFrame:
        # Terms never contain spaces, so the query plan needs only one string literal instead of one per term.
        hits = F.size(
            F.array_intersect(F.split(F.lit(" ".join(self.lexicon)), " "), "terms")
        )
        return rows.withColumn("log_hits", F.log1p(hits))


@dataclass(frozen=True)
class CategoryClassifier:
    """Binary classifier for one category. Predicts the constant ``base_rate`` unless trained on both classes."""

    base_rate: float
    model: PipelineModel | None = None

    def extend(self, rows: DataFrame) -> DataFrame:
        """Append this category's predicted probability as a feature column."""
        if self.model is None:
            scored_df = rows
            probability = F.lit(self.base_rate)
        else:
            scored_df = self.model.transform(rows)
            probability = vector_to_array("probability")[1]
        return scored_df.select(
            *rows.columns,
            probability.alias(f"chance_{len(_get_probability_columns(rows))}"),
        )


@dataclass(frozen=True)
class ClassifierChain:
    """The fitted per-category classifiers, in the order they are applied."""

    links: dict[str, CategoryClassifier]

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id`` for every row, plus ``<category>_probability`` and ``is_<category>`` for each category.

        A text that is null or has no terms gets probability 0 in every category. Ids and duplicate rows do not affect
        the scores. Other columns are dropped.
        """
        scored_df = reduce(
            lambda rows, classifier: classifier.extend(rows),
            self.links.values(),
            _extract_features(docs),
        )
        output_cols = []
        for category, probability_col in zip(
            self.links, _get_probability_columns(scored_df)
        ):
            probability = F.when(
                F.col("log_terms") > 0, F.col(probability_col)
            ).otherwise(0.0)
            output_cols.append(probability.alias(f"{category}_probability"))
            output_cols.append((probability >= threshold).alias(f"is_{category}"))
        return scored_df.select("doc_id", *output_cols)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has ``doc_id`` and a 0/1 column for each of the ``categories``.

    A null label excludes the document from training for that category only. Labels with a null id or no matching
    document are ignored, and conflicting labels for an id resolve to 1. Duplicate texts with identical labels count as
    one example.
    """
    label_cols = [
        F.max(F.col(name).cast("double")).alias(f"label_{index}")
        for index, name in enumerate(categories)
    ]
    classifiers = {}
    with scratch_scope():
        deduped_labels_df = (
            labels.dropna(subset="doc_id").groupBy("doc_id").agg(*label_cols)
        )
        matched_labels_df = materialize(
            deduped_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels_df = materialize(
            bounded_sample(matched_labels_df, "doc_id", settings.max_examples)
        )
        # Safe to broadcast: the sample is bounded by ``max_examples``.
        features_df = _extract_features(IdSet(sampled_labels_df).members(docs)).join(
            F.broadcast(sampled_labels_df), "doc_id"
        )
        # Deduplicate, since copies would bias the base rate and make their rare terms look predictive.
        examples = features_df.groupBy(*features_df.drop("doc_id").columns).agg(
            F.min("doc_id").alias("doc_id")
        )
        examples = materialize(
            examples.withColumn("fold", F.pmod(F.xxhash64("terms"), settings.folds))
        )
        for index, category in enumerate(categories):
            held_out_folds = range(settings.folds if index + 1 < len(categories) else 0)
            labelled_df = examples.withColumn("label", F.col(f"label_{index}")).dropna(
                subset="label"
            )
            fit = partial(
                _fit_category_classifier,
                labelled_df,
                _term_counts(labelled_df),
                settings,
            )
            fold_filters = [
                F.lit(True),
                *(F.col("fold") != fold for fold in held_out_folds),
            ]
            classifiers[category], *fold_models = run_concurrently(
                docs.sparkSession,
                [partial(fit, fold_filter) for fold_filter in fold_filters],
            )
            if fold_models:
                out_of_fold_dfs = [
                    model.extend(examples.filter(F.col("fold") == fold))
                    for fold, model in enumerate(fold_models)
                ]
                examples = materialize(reduce(DataFrame.union, out_of_fold_dfs))
    return ClassifierChain(classifiers)


def _extract_features(docs: DataFrame) -> DataFrame:
    tokenized_df = select_texts(docs).select(
        "doc_id",
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0).alias("all"),
    )
    terms_df = tokenized_df.select(
        "doc_id", F.array_distinct("all").alias("terms"), F.size("all").alias("n_terms")
    )
    repetition = 1 - (F.size("terms") + 1) / (F.col("n_terms") + 1)
    return terms_df.select(
        "doc_id",
        "terms",
        F.log1p("n_terms").alias("log_terms"),
        repetition.alias("repetition"),
    )


def _get_probability_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name.startswith("chance_")]


def _term_counts(examples: DataFrame) -> DataFrame:
    """Count the total and positive examples containing each term, per fold."""
    exploded_df = examples.select("fold", "label", F.explode("terms").alias("term"))
    return materialize(
        exploded_df.groupBy("term", "fold").agg(
            F.count("*").alias("n"), F.sum("label").alias("n_positive")
        )
    )


def _fit_category_classifier(
    examples: DataFrame, term_counts: DataFrame, settings: ChainSettings, kept: Column
) -> CategoryClassifier:
    """Run feature selection and fit the model, both using only the folds that match the ``kept`` filter."""
    examples = examples.filter(kept)
    n_examples, base_rate = examples.agg(F.count("*"), F.avg("label")).first()
    if base_rate in (None, 0, 1):
        return CategoryClassifier(base_rate or 0.0)

    n, n_positive = F.sum("n"), F.sum("n_positive")
    chi2_score = F.try_divide(
        F.pow(n_positive - n * base_rate, 2), n * (n_examples - n)
    )
    is_lexicon_term = (n_positive >= settings.lexicon_support) & (
        n_positive / n > (1 + base_rate) / 2
    )
    agg_exprs = (
        n.alias("n"),
        chi2_score.alias("dependence"),
        is_lexicon_term.alias("is_marker"),
    )
    term_stats_df = term_counts.filter(kept).groupBy("term").agg(*agg_exprs)
    top_terms = (
        term_stats_df.filter(F.col("n") > 1)
        .orderBy(F.desc("dependence"), "term")
        .take(settings.max_terms)
    )
    vocabulary = [row["term"] for row in top_terms] or [""]
    feature_cols = [
        "presence",
        "log_hits",
        "log_terms",
        "repetition",
        *_get_probability_columns(examples),
    ]
    stages = [
        LexiconMatcher([row["term"] for row in top_terms if row["is_marker"]]),
        CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "presence", binary=True
        ),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
    ]
    train_df = materialize(
        PipelineModel(stages).transform(examples).select("features", "label")
    )
    estimator = LogisticRegression(
        regParam=settings.penalty,
        elasticNetParam=0.9,
        standardization=False,
        maxIter=settings.max_iterations,
    )
    model = estimator.fit(train_df.coalesce(n_examples // _EXAMPLES_PER_TASK + 1))
    return CategoryClassifier(base_rate, PipelineModel([*stages, model]))
