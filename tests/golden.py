"""Hand-built posts covering the edge cases of both workloads.

Language en, range 1000..1250 ms, windows of 100 ms. Each row notes the case
it covers. Made up for the tests.
"""

GOLDEN_POSTS = [
    (1, "Great CAFÉ here", 1000, 1, "en"),  # at start
    (2, "cafe was bad", 1100, -1, "en"),  # on a window boundary
    (3, "the cafeteria", 1101, 0, "en"),  # substring for search, not a word for terms
    (4, "#café", 1250, 1, "en"),  # at stop; equals the term
    (5, "cafe cafe cafe", 1250, 1, "en"),  # counted once
    (6, "cafe late", 1251, 1, "en"),  # after stop
    (7, "cafe early", 999, 1, "en"),  # before start
    (8, "buen café", 1050, 1, "es"),  # other language
    (9, None, 1050, 1, "en"),  # no content
    (10, "cafe unrated", 1050, None, "en"),  # no sentiment
    (11, "cafe untimed", None, 1, "en"),  # no time
    (12, "cafe unknown", 1050, 1, None),  # no language
    (13, "see t.co/x cafe", 1050, 1, "en"),  # swallowed by the URL
    (14, "I love New York", 1150, 1, "en"),  # overlapping terms
    (15, "new phone, ugh", 1160, -1, "en"),  # term at the start
]

GOLDEN_TERMS = ["Café", "cafe", "new", "New York", "absent", "amazon.com", None]
