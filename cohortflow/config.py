"""Parameters of the daily course jobs.

Everything a run depends on is an explicit value here, never the wall clock:
pass a different ``CourseParams`` to change the day, the room size or the wording.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Curriculum order of the five sequenced projects: name -> rank.
PROJECT_ORDER: dict[str, int] = {
    "Word Guess Console Game": 0,
    "Hand Gesture Vision Game": 1,
    "Web Data Harvester": 2,
    "League Result Forecaster": 3,
    "Streaming Photo Ingest": 4,
}

# Cohort start labels that are shown under a group alias.
COHORT_ALIASES: dict[str, str] = {
    "June 25": "Zeta",
    "July 25": "Eta",
    "August 25": "Theta",
}

# The support bot whose posts are help requests.
SUPPORT_BOT_ID = "B0HELPDSK1"

# Calendar sheet tab -> event type of its rows.
CALENDAR_FEEDS: dict[str, str] = {
    "Demos": "Demo",
    "Presentations": "Presentation",
    "Q&A": "Q&A",
}

# Items that are on the agenda every day: (name, starts, ends).
RECURRING_ITEMS: tuple[tuple[str, str, str], ...] = (
    ("Focused independent work on your next project task, or reading the related content", "1830", "1930"),
    ("Work with your peers on your next project task", "1930", "2130"),
)


@dataclass(frozen=True)
class Fold:
    """Move learners of ``source`` into ``target``'s group while fewer than ``threshold``."""

    source: str = "Word Guess Console Game"
    target: str = "Hand Gesture Vision Game"
    threshold: int = 4


@dataclass(frozen=True)
class Wording:
    """Message wording. Slots are filled with ``str.format``-style names."""

    greetings: tuple[str, ...] = (
        "Hi {name}!",
        "Hello {name}!",
        "Good evening {name}!",
        "Hey {name}, welcome back!",
        "Great to see you, {name}!",
        "Welcome, {name}!",
        "Hi there {name}!",
        "Hello again {name}!",
    )
    room_sentence: str = "Tonight you are in breakout room {room}."
    roommates_sentence: str = "You will be working with {names}."
    agenda_intros: tuple[str, ...] = (
        "On the board for this session:",
        "Coming up, in order:",
        "Today's agenda:",
        "What to expect today:",
        "Our plan for this evening:",
        "Take a look at today's schedule:",
    )
    footer: str = "Have a productive session!"
    office_hours_notice: str = "Reminder: office hours with the instructors run today after the group work."
    coding_room_notice: str = "Today room {room} is open as a coding room for anyone who wants to pair up."
    group_greetings: tuple[str, ...] = (
        "Good evening, {group}!",
        "Hello {group} group!",
        "Welcome back, {group}!",
        "Hi everyone in {group}!",
        "Hello again, {group}!",
        "Great to see you all, {group}!",
    )
    room_line: str = "Room {room}: {names}"
    week_day_heading: str = "{day}:"
    instructor_header: str = "Agenda for the instructors:"
    instructor_footer: str = "Thank you for hosting tonight."
    demo: str = "{0} hosts a demo, {1}: {2} walks through {3} in room {4} (level: {5})"
    presentation: str = "Presentation {0} by {1}: {2} presents {3}"
    qa_any: str = "Q&A with {0}: ask {1} anything about {2}, in room {3}"
    qa_project: str = "Q&A {0} with {1} for {2}: {3} answers questions on {4} in room {5}"


@dataclass(frozen=True)
class CourseParams:
    """All parameters of the daily jobs, with the course's defaults."""

    as_of: dt.date = dt.date(2026, 1, 13)
    group_size: int = 4
    first_room: int = 4
    first_row: int = 2
    demo_room: int = 3
    by: str = "project"
    project_order: dict[str, int] = field(default_factory=lambda: dict(PROJECT_ORDER))
    fold: Fold = field(default_factory=Fold)
    cohort_aliases: dict[str, str] = field(default_factory=lambda: dict(COHORT_ALIASES))
    suppressed: tuple[str, ...] = ()
    support_bot_id: str = SUPPORT_BOT_ID
    recurring_items: tuple[tuple[str, str, str], ...] = RECURRING_ITEMS
    wording: Wording = field(default_factory=Wording)
    strict_dates: bool = False
    digest_rooms_per_page: int = 10

    def validate(self) -> "CourseParams":
        """Reject bad parameters before any table is read."""
        if self.by not in ("project", "cohort"):
            raise ValueError(f"by must be 'project' or 'cohort', not {self.by!r}")
        if self.group_size < 1:
            raise ValueError("group_size must be positive")
        if not self.wording.greetings or not self.wording.agenda_intros:
            raise ValueError("at least one greeting and one agenda intro are needed")
        return self
