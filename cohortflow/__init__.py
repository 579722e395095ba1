"""cohortflow: Spark jobs that run a cohort-based online course.

From learner, curriculum, quiz, calendar and chat tables it builds the daily roster,
forms breakout rooms, writes checklists and progress reports, renders each learner's
agenda message and summarises support requests. Every step is a DataFrame plan.
"""
