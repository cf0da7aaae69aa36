"""Rule-based filtering, which drops tickets by field value before they incur model costs.

Rules are configuration. They compile to literal predicates, so filtering needs neither a join nor a shuffle.
"""

from __future__ import annotations

import logging
import operator
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.patterns import matches_ignore_case
from deskmill.functions.reuse import reusable
from deskmill.functions.text import select_matching_names, trim
from deskmill.settings import read_toml
from deskmill.sources.tables import collect_within_limit

LOG = logging.getLogger(__name__)

# The incident fields that rules can check, in the order in which failures are reported.
RULE_FIELDS = (
    "opened_at",
    "state",
    "close_code",
    "contact_type",
    "short_description",
    "category",
    "u_resource",
    "assignment_group",
)
_KINDS = ("allow", "deny", "pattern", "min")
_DEFAULT_STATES = ("Closed", "Resolved")
_MAX_RULES = 20_000

# Maps each rule file key to the field and rule kind that it configures.
_TOML_KEYS = {
    "date.min_opened_date": ("opened_at", "min"),
    "state.allowed_states": ("state", "allow"),
    "close_codes.allowed": ("close_code", "allow"),
    "close_codes.rejected": ("close_code", "deny"),
    "contact_types.allowed": ("contact_type", "allow"),
    "contact_types.rejected": ("contact_type", "deny"),
    "auto_generated.reject_if_short_description_matches": (
        "short_description",
        "pattern",
    ),
    "categories.allowed": ("category", "allow"),
    "categories.rejected": ("category", "deny"),
    "resources.allowed": ("u_resource", "allow"),
    "resources.rejected": ("u_resource", "deny"),
    "assignment_groups.rejected": ("assignment_group", "deny"),
}


@dataclass(frozen=True)
class RuleSet:
    """A set of filter rules, stored as (field, kind, value) tuples.

    A field fails if it has ``allow`` values and equals none of them, equals a ``deny`` value, matches a
    ``pattern`` or sorts below a ``min``. Only ``min`` is case-sensitive. The state allowlist is always enforced.
    """

    rules: frozenset[tuple[str, str, str]]

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, object]]) -> RuleSet:
        """Normalize raw rules: trim values and drop blanks, duplicates, and unknown fields and kinds."""
        supported = [
            (field, kind, value)
            for field, kind, value in rules
            if field in RULE_FIELDS and kind in _KINDS
        ]
        if not any((field, kind) == ("state", "allow") for field, kind, _ in supported):
            supported += [("state", "allow", state) for state in _DEFAULT_STATES]
        trimmed = (
            (field, kind, str(value).strip())
            for field, kind, value in supported
            if value is not None
        )
        return cls(frozenset(rule for rule in trimmed if rule[2]))

    @classmethod
    def from_toml(cls, path: str | Path) -> RuleSet:
        """Load a rule file such as config/rules.toml. An invalid regex raises here, before any output is modified."""
        settings, rules = read_toml(path), []
        for key in _TOML_KEYS.keys() & settings.keys():
            values = (
                settings[key] if isinstance(settings[key], list) else [settings[key]]
            )
            # An empty list still counts as configured: an empty state allowlist rejects every ticket.
            rules += [(*_TOML_KEYS[key], value) for value in values or [None]]
        rule_set = cls.of(rules)
        for pattern in rule_set.values("short_description", "pattern"):
            try:
                re.compile(pattern)
            except re.error as error:
                raise ValueError(
                    f"The pattern {pattern!r} in {path} is faulty: {error}."
                ) from error
        return rule_set

    def values(self, field: str, kind: str) -> list[str]:
        """Return the sorted rule values for the given field and kind."""
        return sorted(rule[2] for rule in self.rules if rule[:2] == (field, kind))

    def fails(self, field: str) -> Column:
        """Return whether ``incident_fields`` violates any rule for ``field``."""
        value = trim(f"incident_fields.{field}")
        allowed, denied = (
            [text.lower() for text in self.values(field, kind)]
            for kind in ("allow", "deny")
        )
        predicates = [value < minimum for minimum in self.values(field, "min")]
        if allowed or field == "state":
            predicates.append(~F.lower(value).isin(allowed))
        if denied:
            predicates.append(F.lower(value).isin(denied))
        predicates += [
            matches_pattern(value, pattern) for pattern in self.values(field, "pattern")
        ]
        return reduce(operator.or_, predicates) if predicates else F.lit(False)


def matches_pattern(value: Column, pattern: str) -> Column:
    """Return whether a trimmed value contains a case-insensitive match for ``pattern``. Empty values never match."""
    return (value != "") & matches_ignore_case(value, pattern)


@reusable
def rejection_reasons(rules: RuleSet) -> Column:
    """Return a ticket's failing fields in ``RULE_FIELDS`` order, or an empty array if it passes."""
    return select_matching_names({field: rules.fails(field) for field in RULE_FIELDS})


@reusable
def passes(rules: RuleSet) -> Column:
    """Return whether a ticket passes all rules, short-circuiting on the first failure."""
    return ~reduce(operator.or_, map(rules.fails, RULE_FIELDS))


def load_rule_sets(filter_rules: DataFrame) -> dict[str, RuleSet]:
    """Load all rule sets from a ``filter_rules`` table, keyed by name."""
    rows = collect_within_limit(filter_rules, _MAX_RULES)
    rows = (
        collect_within_limit(filter_rules.distinct(), _MAX_RULES)
        if rows is None
        else rows
    )
    if rows is None:
        raise ValueError(f"A rule table may hold at most {_MAX_RULES} different rules.")
    rules_by_name = defaultdict(list)
    for row in rows:
        rules_by_name[row.rule_set].append((row.field_name, row.kind, row.rule_value))
    return {name: RuleSet.of(rules) for name, rules in sorted(rules_by_name.items())}


def pick_rule_set(rule_sets: dict[str, RuleSet], name: str) -> RuleSet:
    """Return the named rule set. A set with no rows is valid and enforces only the default states."""
    if name not in rule_sets:
        LOG.warning(
            "Rule set %r has no rules; only the default states are required.", name
        )
    return rule_sets.get(name, RuleSet.of([]))
