"""Data-quality rules that split a table into valid rows and rejected rows with a failure reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uncapped.functions.geometry import is_plausible_position
from uncapped.functions.labels import Vocabulary
from uncapped.functions.missing import normalize_missing_values
from uncapped.functions.months import parse_iso_date
from uncapped.functions.names import make_unique_name, named
from uncapped.operators.joins import (
    fits_broadcast_threshold,
    key_hash,
    lookup_join,
    is_broadcast_enabled,
    split_by_bloom_filter,
)
from uncapped.sources.lake import COMPRESSION_CODEC, FAILURE_REASON_COLUMN
from uncapped.sources.scratch import materialize
from uncapped.sources.tables import LINEAGE_COLUMNS, ROW_ID

DUPLICATE_REASON = "duplicated_record"
INCOMPLETE_REASON = "null_in_mandatory_field"


@dataclass(frozen=True)
class ValidationChain:
    """An ordered chain of validation rules over a table with a unique row id. Each method returns an extended chain.

    A rule applies only to rows that passed the preceding rules. Row-level rules are collected as conditions and
    evaluated together, so a chain costs one pass plus one shuffle for each ``deduplicate``::

        chain = ValidationChain.of(raw).require_complete().deduplicate(["outlet_id"]).require_position()
        chain.kept, chain.rejected
    """

    source: DataFrame
    row_id: str
    # This stage's input rows, including helper columns, and the pending (reason, condition) rules.
    rows: DataFrame
    rules: tuple[tuple[str, Column], ...] = ()
    # The upstream chain whose valid rows were deduplicated or transformed into ``rows``.
    earlier: ValidationChain | None = None
    # Set by ``deduplicate``: the key columns and the candidate duplicate rows.
    keys: tuple[str, ...] = ()
    suspects: DataFrame | None = None
    # Whether the candidates were materialized separately, so that re-reading ``rows`` shuffles no other rows.
    is_sifted: bool = False

    @classmethod
    def of(
        cls, source: DataFrame, row_id: str = ROW_ID, *, keep_blanks: bool = False
    ) -> ValidationChain:
        """Start a chain. NaN and empty strings become null, unless ``keep_blanks`` is set."""
        return cls(
            source, row_id, source if keep_blanks else normalize_missing_values(source)
        )

    @property
    def kept(self) -> DataFrame:
        """The rows that pass every rule."""
        return self.rows.filter(self._passes).select(*self._columns)

    @property
    def rejected(self) -> DataFrame:
        """All rejected rows, cast to the source schema, with their ``_failure_reason``."""
        rejected_df = self.verdicts.filter(F.col(FAILURE_REASON_COLUMN).isNotNull())
        if self.keys:
            rejected_df = rejected_df.union(
                self._repeated().select(*self._columns, F.lit(DUPLICATE_REASON))
            )
        cast_columns = [
            named(field.name).cast(field.dataType) for field in self.source.schema
        ]
        rejected_df = rejected_df.select(*cast_columns, FAILURE_REASON_COLUMN)
        return self.earlier.rejected.union(rejected_df) if self.earlier else rejected_df

    @property
    def verdicts(self) -> DataFrame:
        """This stage's rows, each with the reason for the first rule it fails, or null if it is valid."""
        return self.rows.select(
            *self._columns, F.coalesce(*self._reasons).alias(FAILURE_REASON_COLUMN)
        )

    @property
    def violations(self) -> DataFrame:
        """This stage's rows, once per failed rule, with each rule evaluated independently."""
        failure_reason = F.explode(F.array_compact(F.array(*self._reasons))).alias(
            FAILURE_REASON_COLUMN
        )
        return self.rows.filter(~self._passes.eqNullSafe(True)).select(
            *self._columns, failure_reason
        )

    def materialized(self) -> ValidationChain:
        """Run the chain's shuffles and joins once, for callers that read both the valid and the rejected rows."""
        return replace(self, rows=materialize(self.rows))

    def require(self, condition: Column, reason: str) -> ValidationChain:
        """Reject rows for which ``condition`` is false or null."""
        return replace(self, rules=(*self.rules, (reason, condition)))

    def require_complete(
        self, columns: Sequence[str] | None = None, optional: Sequence[str] = ()
    ) -> ValidationChain:
        """Reject rows with a null in any of ``columns``, by default all business columns not in ``optional``."""
        columns = columns or [
            column for column in self._business_columns if column not in optional
        ]
        return self.require(
            reduce(and_, [named(column).isNotNull() for column in columns]),
            INCOMPLETE_REASON,
        )

    def require_range(
        self, column: str, low: float = float("-inf"), high: float = float("inf")
    ) -> ValidationChain:
        """Reject values outside ``[low, high]``. Nulls pass."""
        return self.require(
            F.col(column).isNull() | F.col(column).between(low, high),
            f"{column}_out_of_range",
        )

    def require_position(
        self, latitude: str = "latitude", longitude: str = "longitude"
    ) -> ValidationChain:
        """Reject coordinates that are out of bounds, at (0, 0) or incomplete."""
        is_plausible = is_plausible_position(F.col(latitude), F.col(longitude))
        return self.require(is_plausible, f"{latitude}_{longitude}_geo_out_of_bounds")

    def require_known(self, column: str, vocabulary: Vocabulary) -> ValidationChain:
        """Reject labels that are null or not in ``vocabulary``."""
        return self.require(
            F.col(column).isin(*vocabulary.labels), f"{column}_unknown_value"
        )

    def require_parent(
        self, column: str, parent: DataFrame, parent_column: str | None = None
    ) -> ValidationChain:
        """Reject rows whose foreign key is null or has no exact match in ``parent``.

        If the parent key set is too large to broadcast, the rows are joined to the orphan keys instead. The rows are
        shuffled only if that set is also too large to broadcast.
        """
        match_flag = make_unique_name("_is_listed", self.rows.columns)
        lookup_df = parent.select(
            F.col(parent_column or column).alias(column)
        ).distinct()
        condition = F.col(match_flag)
        if not fits_broadcast_threshold(lookup_df):
            child_keys = (
                (self.earlier.kept if self.keys else self.rows)
                .select(column)
                .distinct()
            )
            lookup_df = child_keys.join(lookup_df, column, "left_anti")
            condition = F.col(column).isNotNull() & F.col(match_flag).isNull()
        lookup_df = lookup_df.withColumn(match_flag, F.lit(True))
        joined = lookup_join(
            self.rows,
            lookup_df,
            [column],
            "left",
            spread_by=[self.row_id],
            key_source=self.source,
        )
        return replace(self, rows=joined).require(condition, f"invalid_fk_{column}")

    def clean_labels(self, column: str, vocabulary: Vocabulary) -> ValidationChain:
        """Trim and correct the labels of a column. Rows rejected earlier keep their raw values."""
        return self._rewrite(column, vocabulary.clean(F.col(column)))

    def cast(self, column: str, data_type: str) -> ValidationChain:
        """Cast a column to ``data_type``, rejecting values that cannot be cast. Nulls pass."""
        return self._convert(column, F.col(column).try_cast(data_type))

    def parse_dates(self, column: str, pattern: str | None = None) -> ValidationChain:
        """Parse strings as yyyy-MM-dd dates, or as timestamps in a Spark ``pattern``, rejecting unparseable values."""
        text = F.col(column)
        return self._convert(
            column,
            (
                F.try_to_timestamp(text, F.lit(pattern))
                if pattern
                else parse_iso_date(text)
            ),
        )

    def require_convertible(self, column: str, converted: Column) -> ValidationChain:
        """Reject rows where ``column`` is non-null but ``converted`` is null."""
        return self.require(
            F.col(column).isNull() | converted.isNotNull(), f"{column}_type_mismatch"
        )

    def deduplicate(
        self, keys: Sequence[str] | None = None, *, sift: bool = False
    ) -> ValidationChain:
        """Keep the first row per key. ``keys`` defaults to all business columns, and nulls compare equal.

        Every row in a duplicate group is reported as rejected, including the retained one, so that they can be
        compared. This uses an aggregation rather than a window, so any number of duplicates collapses map-side.
        With ``sift``, a large table is prefiltered by counting its key hashes, and only candidate duplicates are
        materialized and shuffled. This costs two extra scans.
        """
        keys = tuple(keys or self._business_columns)
        non_key_columns = [
            column
            for column in self.source.columns
            if column not in (*keys, self.row_id)
        ]
        candidates, unique_rows = self.kept, None
        use_prefilter = (
            sift
            and is_broadcast_enabled(self.source)
            and not fits_broadcast_threshold(self.source)
        )
        if use_prefilter:
            duplicate_hashes = (
                candidates.groupBy(key_hash(keys)).count().filter(F.col("count") > 1)
            )
            candidates, unique_rows = split_by_bloom_filter(
                candidates, keys, duplicate_hashes
            )
            candidates = materialize(candidates, codec=COMPRESSION_CODEC)
        deduplicated = candidates.groupBy(*map(named, keys)).agg(
            F.min(self.row_id).alias(self.row_id),
            F.count("*").alias(self._copies),
            *[
                F.min_by(named(column), self.row_id).alias(column)
                for column in non_key_columns
            ],
        )
        if unique_rows is not None:
            deduplicated = deduplicated.unionByName(
                unique_rows.withColumn(self._copies, F.lit(1))
            )
        return ValidationChain(
            self.source,
            self.row_id,
            deduplicated,
            earlier=self,
            keys=keys,
            suspects=candidates,
            is_sifted=use_prefilter,
        )

    def _repeated(self) -> DataFrame:
        """Return all rows with a duplicate key. Only those keys are joined, as structs for null-safe matching."""
        key_column = make_unique_name("_key", self.rows.columns)
        key_struct = F.struct(*map(named, self.keys))
        duplicate_keys = self.rows.filter(F.col(self._copies) > 1).select(
            key_struct.alias(key_column), self._copies
        )
        candidates = self.suspects.withColumn(key_column, key_struct)
        return lookup_join(
            candidates,
            duplicate_keys,
            [key_column],
            spread_by=[self.row_id],
            counted_in=self._copies,
        )

    def _convert(self, column: str, converted: Column) -> ValidationChain:
        return self.require_convertible(column, converted)._rewrite(column, converted)

    def _rewrite(self, column: str, value: Column) -> ValidationChain:
        return ValidationChain(
            self.source, self.row_id, self.kept.withColumn(column, value), earlier=self
        )

    @property
    def _columns(self) -> list[Column]:
        return [named(column) for column in self.source.columns]

    @property
    def _copies(self) -> str:
        return make_unique_name("_copies", self.source.columns)

    @property
    def _business_columns(self) -> list[str]:
        return [
            column
            for column in self.source.columns
            if column not in (self.row_id, *LINEAGE_COLUMNS)
        ]

    @property
    def _passes(self) -> Column:
        return reduce(and_, [condition for _, condition in self.rules], F.lit(True))

    @property
    def _reasons(self) -> list[Column]:
        null_reason = F.lit(None).cast("string")
        return [
            F.when(condition, null_reason).otherwise(reason)
            for reason, condition in self.rules
        ] or [null_reason]
