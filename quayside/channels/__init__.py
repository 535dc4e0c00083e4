"""Marketing channel attribution and audience analytics.

``sessions`` has ``userid``, ``sessionid`` and ``channel``; ``times`` has ``sessionid`` and ``ts``. Neither
has an enforced primary key. A *touch* is a distinct ``(userid, sessionid, channel, ts)`` row with no nulls,
produced by joining the two. A user's touches are ordered by ``ts``, then ``sessionid``, then ``channel``.
"""
