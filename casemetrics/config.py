"""Vocabularies and report settings.

Every operator takes its vocabulary as an argument; the defaults below are
the values the weekly support-case reports use.  They are plain data so a
team can swap them without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cell texts that a spreadsheet export writes for "no value"; they are read as null.
NA_TOKENS: tuple[str, ...] = (
    "", "N/A", "NA", "n/a", "#N/A", "null", "NULL", "None", "nan", "NaN",
)

# The same list without the empty string: comment texts that count as blank.
BLANK_COMMENT_TOKENS: tuple[str, ...] = (
    "N/A", "NA", "n/a", "#N/A", "null", "NULL", "None", "nan", "NaN",
)

# Date layouts found in the exports, as Spark datetime patterns.
DATE_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy",
    "M/d/yyyy h:mm:ss AM|PM",
)

# Report columns and their headers in the raw CSV exports.
CASE_HEADERS = {
    "case_id": "Case ID", "requester": "Requester", "requester_skill": "Requester Skill",
    "requester_supervisor": "Requester Supervisor", "skip_manager": "Skip Manager", "resolver": "Resolver",
    "gap": "Gap", "site": "Site", "case_date": "Date", "question": "Question",
    "advisor_comments": "Advisor Comments", "category": "Category",
}
RESOLUTION_HEADERS = {
    "case_id": "Case ID", "associate": "Associate", "supervisor": "Supervisor", "category": "Category",
    "resolved_at": "Resolved At", "resolution_code": "Resolution Code", "notes": "Notes",
}

# Logins of the regional resolver team (compared lower-cased).
RESOLVER_TEAM: tuple[str, ...] = (
    "resolver_01", "resolver_02", "resolver_03", "resolver_04", "resolver_05",
    "resolver_06", "resolver_07", "resolver_08", "resolver_09",
)

# Enriched case categories counted as regional cases.
CASE_CATEGORIES: tuple[str, ...] = (
    "Missing Inbound - Region A",
    "Missing Inbound - Region B",
    "Missing Inbound - Region C",
    "Missing Inbound - Region D",
    "Missing Inbound - Region E",
    "High Priority Proactive - Regional",
    "High Value Proactive - Regional",
    "High Value Investigation - Regional",
    "High Value Investigation - Regional Alt Lang 1",
    "High Value Investigation - Regional Alt Lang 2",
)

# Resolution categories whose lines count towards the scorecard.
RESOLUTION_CATEGORIES: tuple[str, ...] = (
    "Missing Inbound - Region A",
    "Missing Inbound - Region B",
    "Missing Inbound - Region C",
    "Missing Inbound - Region D",
    "Missing Inbound - Region E",
    "High Priority Proactive - Regional",
    "High Value Investigation - Regional",
    "High Value Investigation - Regional Alt Lang 1",
    "High Value Investigation - Regional Alt Lang 2",
    "Low Value Investigation - Regional",
    "Low Value Investigation - Regional Alt Lang 1",
    "Low Value Investigation - Regional Alt Lang 2",
)

# Comment tags, in priority order (earlier wins fuzzy-match ties).
COMMENT_TAGS: tuple[str, ...] = (
    "#Review_needed",
    "#Tool_not_used",
    "#Tool_used_confirmation",
    "#Tool_used_incorrect_prompt",
    "#Tool_error",
)
BLANKS_LABEL = "Blanks"
OTHER_LABEL = "Other comments"
# Every label a comment can get, in report order.
COMMENT_LABELS: tuple[str, ...] = COMMENT_TAGS + (BLANKS_LABEL, OTHER_LABEL)
FUZZY_THRESHOLD = 0.80

# Category groups in report order.
CATEGORY_GROUPS: tuple[str, ...] = (
    "Non-Investigation", "Overall Investigation", "Distribution", "Audit", "Disputes",
)
UNMAPPED_GROUP = "Unmapped"

INVALID_GAP = "Invalid Andon"

# Review-queue workbook sheets.
QUEUE_SHEETS: tuple[str, ...] = ("Unassigned Cases", "Unresolved Cases", "Resolved Cases")


@dataclass(frozen=True)
class QueueView:
    """A named subset of one review-queue sheet.

    ``column``/``value`` select rows whose trimmed column equals the value;
    ``column=None`` keeps the whole sheet.
    """

    name: str
    sheet: str
    column: str | None = None
    value: str | None = None


def default_queue_views() -> tuple[QueueView, ...]:
    """The nine views: each sheet whole, and its high-value and low-value rows."""
    hv_queue, lv_queue = "queue-hv-review@example.com", "queue-lv-review@example.com"
    hv_cat, lv_cat = "HV Investigation Review - Regional", "LV Investigation Review - Regional"
    views = []
    for sheet in QUEUE_SHEETS:
        column, hv, lv = (
            ("category", hv_cat, lv_cat) if sheet == "Resolved Cases" else ("queue", hv_queue, lv_queue)
        )
        views += [
            QueueView(sheet, sheet),
            QueueView(f"{sheet} (HV)", sheet, column, hv),
            QueueView(f"{sheet} (LV)", sheet, column, lv),
        ]
    return tuple(views)


# Queue duration metrics: (column, label).
QUEUE_METRICS: tuple[tuple[str, str], ...] = (
    ("transfer_to_review", "Transfer to Review"),
    ("in_review", "In Review"),
    ("time_to_close", "Time to Close"),
)


@dataclass(frozen=True)
class ReportConfig:
    """Vocabulary shared by the case reports."""

    resolver_team: tuple[str, ...] = RESOLVER_TEAM
    case_categories: tuple[str, ...] = CASE_CATEGORIES
    resolution_categories: tuple[str, ...] = RESOLUTION_CATEGORIES
    comment_tags: tuple[str, ...] = COMMENT_TAGS
    category_groups: tuple[str, ...] = CATEGORY_GROUPS
    invalid_gap: str = INVALID_GAP
    queue_views: tuple[QueueView, ...] = field(default_factory=default_queue_views)
