"""Column roles and engine defaults.

One frozen dataclass holds every name and switch the operators need, so a caller
can rename a column role or change a policy without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


# The long table's columns, in output and sort order.
CANONICAL_COLUMNS = (
    "hemisphere",
    "continent",
    "polity",
    "commodity",
    "variable",
    "unit",
    "year",
    "value",
    "notes",
    "footnotes",
    "yearbook",
    "document",
)


@dataclass(frozen=True)
class Config:
    """Column roles, token syntax and rule-loop policy."""

    canonical_columns: tuple[str, ...] = CANONICAL_COLUMNS
    # Columns that must hold text on import.
    required_columns: tuple[str, ...] = ("continent", "polity", "unit", "footnotes")
    # Columns the post-import audit requires to be non-blank.
    audited_non_empty: tuple[str, ...] = (
        "continent",
        "polity",
        "commodity",
        "variable",
        "unit",
        "yearbook",
        "document",
    )
    # Columns whose rule keys are always the exact text.
    exact_key_columns: tuple[str, ...] = ("year", "value", "yearbook", "document")
    # Columns resolved by concatenating candidates rather than taking the last.
    concatenate_columns: tuple[str, ...] = ("notes",)
    footnote_column: str = "footnotes"
    notes_column: str = "notes"
    value_column: str = "value"
    unit_column: str = "unit"
    commodity_column: str = "commodity"
    year_column: str = "year"
    document_column: str = "document"
    token_delimiter: str = ";"
    token_joiner: str = "; "
    wildcard: str = "__ANY__"
    unknown_commodity: str = "(unknown_commodity)"
    all_commodity_key: str = "all commodity"
    master_unit_sheet: str = "master_unit"
    header_aliases: dict[str, str] = field(default_factory=lambda: {"country": "polity"})
    blank_label: str = "(blank)"
    min_year: int = 1900
    max_year: int = 2026
    multi_pass: bool = True
    max_passes: int = 10
    cycle_policy: str = "warn"
    drop_null_values: bool = True
    count_token_rewrites: bool = False
    # Whether a full run ends before its first write when a rule file has faulty rules.
    stop_on_faulty_rules: bool = False

    @property
    def token_columns(self) -> tuple[str, ...]:
        """Columns matched token by token: footnotes and every concatenated column."""
        return (self.footnote_column, *self.concatenate_columns)

    @property
    def listed_columns(self) -> tuple[str, ...]:
        """Columns exported as distinct-value lists: all but year and value."""
        return tuple(
            c for c in self.canonical_columns if c not in (self.year_column, self.value_column)
        )

    def with_(self, **changes) -> "Config":
        return replace(self, **changes)


DEFAULT = Config()
