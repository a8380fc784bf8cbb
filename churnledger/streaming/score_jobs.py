"""Streaming jobs for risk scores: rescoring as usage arrives, and labeling logged scores as bills arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_contains,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
)

from churnledger.functions.numbers import to_indicator
from churnledger.functions.predicates import in_lookback, is_valid_score
from churnledger.models.scorecards import read_scorecards, scorecard_scores
from churnledger.operators.features import (
    TOTALS_SCHEMA,
    features_from_totals,
    usage_totals,
)
from churnledger.operators.feed import (
    CUSTOMER_DAY,
    DELIVERY,
    filter_new_rows,
    with_first_seen_markers,
)
from churnledger.operators.frames import build_model_inputs
from churnledger.operators.joins import lookup_join
from churnledger.operators.labels import first_late_day
from churnledger.operators.payments import get_late_bills
from churnledger.rules import DEFAULT_RULES, LATE_PAYMENT_LABEL, Rules
from churnledger.runtime import checkpoint
from churnledger.schemas import (
    BIGINT,
    CUSTOMERS,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    schema,
)
from churnledger.sources.tables import SnapshotTable
from churnledger.streaming.feed_jobs import latest_delivery_totals
from churnledger.streaming.job import StreamJob
from churnledger.streaming.sinks import (
    AppendTable,
    CustomerSortedTable,
    SomeCustomers,
    UpsertTable,
    aggregate_by_key,
)

DAY_TOTALS = schema(schema(customer_id=STRING, event_date=DATE), TOTALS_SCHEMA)
DELIVERED_TOTALS = schema(DAY_TOTALS, received_at=TIMESTAMP)
LOGGED_SCORES = schema(
    score_id=BIGINT, customer_id=STRING, as_of_date=DATE, score=DOUBLE
)
SCORED_DAY_KEY = ("customer_id", "as_of_date")
SETTLED_DAYS = schema(customer_id=STRING, as_of_date=DATE, first_late_day=DATE)


class LiveRiskScores(StreamJob):
    """Keeps one date's scorecard scores up to date as the feed corrects and extends the usage ``history``.

    The history and customers are read once, at initialisation, and stored sorted by customer, with the history
    aggregated to daily totals. Each batch then reads, rescores and writes only the affected customers.
    A customer-day delivered by the feed replaces the same customer-day in the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scores: SnapshotTable,
        as_of: date,
        *,
        history: DataFrame,
        customers: DataFrame,
        scorecard_terms: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, as_of=as_of, rules=rules)
        self.scores = scores
        self.as_of = as_of
        self.rules = rules
        self.in_lookback = in_lookback([as_of], rules)
        self.history = history.filter(self.in_lookback)
        self.customers = customers
        self.scorecards = read_scorecards(scorecard_terms)
        self.known = CustomerSortedTable(spark, f"{folder}/customers", CUSTOMERS)
        self.past_days = CustomerSortedTable(spark, f"{folder}/past_days", DAY_TOTALS)
        self.delivered = UpsertTable(
            spark,
            f"{folder}/delivered_days",
            DELIVERED_TOTALS,
            latest_delivery_totals,
            in_customer_order=True,
        )

    def initialise(self) -> None:
        self.known.replace(self.customers)
        self.past_days.replace(
            self.history.groupBy(*CUSTOMER_DAY).agg(*usage_totals(self.rules))
        )
        self.scores.replace_dates(
            self._score(self.past_days.read(), self.known.read()), [self.as_of]
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return with_first_seen_markers(
            feed.filter(self.in_lookback)
            .dropna(subset=list(DELIVERY))
            .drop("sms_count")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(
            filter_new_rows(batch_df).groupBy(*DELIVERY).agg(*usage_totals(self.rules))
        )
        if batch_totals.isEmpty():
            return
        self.delivered.upsert(batch_totals, batch_id)
        affected_customers = SomeCustomers.of(batch_totals)
        feed_totals = checkpoint(
            self.delivered.read(among=affected_customers).drop("received_at")
        )
        retained_df = affected_customers.their(self.past_days.read()).join(
            feed_totals, list(CUSTOMER_DAY), "left_anti"
        )
        rescored_df = self._score(
            retained_df.unionByName(feed_totals),
            affected_customers.their(self.known.read()),
        )
        self.scores.amend(rescored_df, self.as_of, affected_customers.ids)

    def result(self) -> DataFrame:
        return self.scores.read_dates([self.as_of])

    def _score(self, daily_totals: DataFrame, customers: DataFrame) -> DataFrame:
        snapshot = features_from_totals(
            daily_totals.withColumn("as_of_date", lit(self.as_of)), self.rules
        )
        return scorecard_scores(
            build_model_inputs(snapshot, customers), self.scorecards
        )


class ScoreOutcomes(StreamJob):
    """Matches each logged late-payment score to the first late bill in its prediction horizon, if one has arrived.

    A stream-stream outer join would require a watermark and so drop late rows. Instead, the state holds each
    customer's scoring dates and late-payment dates, which are bounded by the number of calendar days. Each batch
    appends its scores and upserts the scoring dates whose outcome is determined by that batch's rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules=rules)
        self.rules = rules
        self.scores = AppendTable(spark, f"{folder}/scores", LOGGED_SCORES)
        self.settled = UpsertTable(
            spark,
            f"{folder}/settled_days",
            SETTLED_DAYS,
            aggregate_by_key(F.min, *SCORED_DAY_KEY),
        )

    def transform(self, score_log: DataFrame, usage: DataFrame) -> DataFrame:
        scores = score_log.filter(
            (col("label_name") == LATE_PAYMENT_LABEL)
            & isnotnull("customer_id")
            & is_valid_score()
        )
        late_bills = get_late_bills(usage, self.rules).select("customer_id", "late_day")
        events = scores.select(*LOGGED_SCORES.names).unionByName(
            late_bills, allowMissingColumns=True
        )
        customer_state = events.groupBy("customer_id").agg(
            collect_set("as_of_date").alias("scored_dates"),
            collect_set("late_day").alias("late_days"),
        )
        return customer_state.unionByName(events, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        self.scores.append(batch_df.filter(isnotnull("score_id")), batch_id)
        customer_state = batch_df.groupBy("customer_id").agg(
            *(
                any_value(name, True).alias(name)
                for name in ("scored_dates", "late_days")
            ),
            collect_set("as_of_date").alias("new_dates"),
            collect_set("late_day").alias("new_late_days"),
        )
        outcome_date = first_late_day(self.rules)
        is_updated = array_contains("new_dates", col("as_of_date")) | array_contains(
            "new_late_days", outcome_date
        )
        updates_df = customer_state.withColumn(
            "as_of_date", explode("scored_dates")
        ).filter(outcome_date.isNotNull() & is_updated)
        self.settled.upsert(
            updates_df.withColumn("first_late_day", outcome_date), batch_id
        )

    def result(self) -> DataFrame:
        joined_df = lookup_join(
            self.scores.read(), self.settled.read(), SCORED_DAY_KEY, "left"
        )
        outcome = to_indicator(isnotnull("first_late_day")).alias("outcome")
        return joined_df.select(*LOGGED_SCORES.names, "first_late_day", outcome)
