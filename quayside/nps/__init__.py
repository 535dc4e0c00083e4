"""Net Promoter Score (NPS) jobs and reports for the satisfaction survey.

``responses`` has the columns ``id``, ``created_at``, ``score``, ``userid``, ``received_at`` and ``feedback``.
Unless documented otherwise, functions count every row, including duplicates, and compute NPS with
:func:`quayside.functions.scores.nps_by_counts`.
"""
