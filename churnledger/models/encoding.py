"""One-hot encoding of the model inputs, fitted on training data only.

The feature vector has one slot per contract, then per payment method, then per numeric input. Categories
are sorted by code point, with null as a separate, final category. A category not seen during fitting
is encoded as all zeros.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from churnledger.operators.joins import lookup_join
from churnledger.operators.ordering import with_position
from churnledger.rules import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from churnledger.runtime import checkpoint

FEATURES_COLUMN = "features"
UNSEEN_CATEGORY_CODE = -1


@dataclass(frozen=True)
class Encoding:
    """The fitted categories, kept in a DataFrame and applied with joins to support any cardinality."""

    categories: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def learn(cls, df: DataFrame, keep_null: bool = True) -> "Encoding":
        """Assign a slot to every distinct category in ``df``, with no minimum frequency."""
        categories = (
            df.unpivot([], list(CATEGORICAL_INPUTS), "input_name", "category")
            .filter(isnotnull("category") | lit(keep_null))
            .distinct()
        )
        indexed = with_position(
            categories, ["input_name"], [asc_nulls_last("category")]
        )
        return cls._of(checkpoint(indexed.select("input_name", "category", "position")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        return cls._of(spark.read.parquet(path))

    @classmethod
    def _of(cls, categories: DataFrame) -> "Encoding":
        sizes = categories.agg(
            *(
                count_if(col("input_name") == name).alias(name)
                for name in CATEGORICAL_INPUTS
            )
        )
        return cls(categories, sizes.first().asDict())

    def save(self, path: str) -> None:
        self.categories.write.parquet(path)

    def first_slot(self, input_name: str) -> int:
        order = (*CATEGORICAL_INPUTS, *NUMERIC_INPUTS)
        return sum(self.sizes.get(name, 1) for name in order[: order.index(input_name)])

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Replace each category with its position within its input's slots, or ``UNSEEN_CATEGORY_CODE`` if unseen."""
        positions = {
            name: coalesce(f"_{name}", lit(UNSEEN_CATEGORY_CODE))
            for name in CATEGORICAL_INPUTS
        }
        return self._looked_up(df).withColumns(positions).select(*df.columns)

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Add an ``entries`` array of ``(slot, input_name, value)`` per input. Unseen categories have value 0."""

        def build_entry(name: str, position: Column, value: Column) -> Column:
            slot = (self.first_slot(name) + position).cast("int")
            return struct(
                slot.alias("slot"),
                lit(name).alias("input_name"),
                value.cast("double").alias("value"),
            )

        entries = array(
            *(
                build_entry(name, coalesce(f"_{name}", lit(0)), isnotnull(f"_{name}"))
                for name in CATEGORICAL_INPUTS
            ),
            *(build_entry(name, lit(0), col(name)) for name in NUMERIC_INPUTS),
        )
        return self._looked_up(df).select(*df.columns, entries.alias("entries"))

    def nonzero_slots(self, df: DataFrame) -> DataFrame:
        """Return the encoding in long format, with one row per ``customer_id`` and nonzero entry."""
        return (
            self.with_entries(df)
            .select("customer_id", inline("entries"))
            .filter(col("value") != 0)
        )

    def with_vector(
        self, df: DataFrame, numeric_expr: Callable[[str], Column] = col
    ) -> DataFrame:
        """Add the MLlib feature vector ``FEATURES_COLUMN``. ``numeric_expr`` computes each numeric input's value."""
        # Unseen categories map to an extra, final position, which the encoder drops.
        # Setting the cardinality in the column metadata saves the encoder a pass over the data.
        positions = {
            f"_{name}": coalesce(f"_{name}", lit(size)).alias(
                f"_{name}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
            )
            for name, size in self.sizes.items()
            if size
        }
        numerics = {
            f"_{name}": numeric_expr(name).cast("double").alias(f"_{name}")
            for name in NUMERIC_INPUTS
        }
        features = self._looked_up(df).select(
            *df.columns, *positions.values(), *numerics.values()
        )
        one_hot_cols = [f"{name}_slots" for name in positions]
        if one_hot_cols:
            features = (
                OneHotEncoder(inputCols=list(positions), outputCols=one_hot_cols)
                .fit(features)
                .transform(features)
            )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *numerics], outputCol=FEATURES_COLUMN
        )
        return assembler.transform(features).select(*df.columns, FEATURES_COLUMN)

    def _looked_up(self, df: DataFrame) -> DataFrame:
        for name in CATEGORICAL_INPUTS:
            # Wrap the join key in a struct to make the join null-safe.
            lookup = self.categories.filter(col("input_name") == name).select(
                struct("category").alias("_category"), col("position").alias(f"_{name}")
            )
            keyed = df.withColumn("_category", struct(col(name).alias("category")))
            df = lookup_join(keyed, lookup, ["_category"], "left").drop("_category")
        return df
