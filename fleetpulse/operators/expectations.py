"""Named data-quality rules: drop rules remove rows, warn rules keep and count them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.constants import KNOWN_SENSOR_TYPES


@dataclass(frozen=True)
class Rule:
    name: str
    action: str  # 'drop' or 'warn'
    sql: str

    def predicate(self) -> Column:
        """True when the row passes; a NULL rule result counts as a failure."""
        return F.coalesce(F.expr(self.sql), F.lit(False))


_known = ", ".join(f"'{t}'" for t in KNOWN_SENSOR_TYPES)

# The silver job's rules, in the order they are judged.
DEVICE_ID_NOT_NULL = Rule("device_id_not_null", "drop", "device_id IS NOT NULL")
EVENT_TIME_NOT_NULL = Rule("event_time_not_null", "drop", "event_time IS NOT NULL AND NOT isnan(event_time) AND try_cast(event_time AS timestamp) IS NOT NULL")
KNOWN_SENSOR_TYPE = Rule("known_sensor_type", "warn", f"sensor_type IN ({_known})")

SILVER_RULES: tuple[Rule, ...] = (DEVICE_ID_NOT_NULL, EVENT_TIME_NOT_NULL, KNOWN_SENSOR_TYPE)


def drop_rules(rules: tuple[Rule, ...] = SILVER_RULES) -> tuple[Rule, ...]:
    return tuple(r for r in rules if r.action == "drop")


def passes_drop_rules(rules: tuple[Rule, ...] = SILVER_RULES) -> Column:
    """Conjunction of every drop rule."""
    out = F.lit(True)
    for rule in drop_rules(rules):
        out = out & rule.predicate()
    return out


def apply_drop_rules(df: DataFrame, rules: tuple[Rule, ...] = SILVER_RULES) -> DataFrame:
    return df.where(passes_drop_rules(rules))


def rule_metric_columns(rules: tuple[Rule, ...] = SILVER_RULES) -> list[Column]:
    """Pass and fail counters for each rule. Drop rules are judged on every
    row; warn rules only on rows that survive all drop rules."""
    kept = passes_drop_rules(rules)
    cols = []
    for rule in rules:
        ok = rule.predicate()
        scope = F.lit(True) if rule.action == "drop" else kept
        cols.append(F.count_if(scope & ok).alias(f"{rule.name}__passed"))
        cols.append(F.count_if(scope & ~ok).alias(f"{rule.name}__failed"))
    return cols


def expectation_report(df: DataFrame, rules: tuple[Rule, ...] = SILVER_RULES) -> DataFrame:
    """One row per rule with its action and pass/fail counts, from a single scan."""
    counts = df.agg(*rule_metric_columns(rules))
    stack = ", ".join(
        f"'{r.name}', '{r.action}', `{r.name}__passed`, `{r.name}__failed`" for r in rules
    )
    return counts.selectExpr(
        f"stack({len(rules)}, {stack}) AS (rule, action, n_passed, n_failed)"
    )
