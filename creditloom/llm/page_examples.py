"""Synthetic pages with labelled lines, so the line classifier sees both classes even if its corpus lacks one."""

from __future__ import annotations

import random

BOILERPLATE, CONTENT = 0, 1

PROSE = """
    The river rises in the hills north of the town and reaches the sea after a slow week. Few boats use it.
    In 1887 a flood carried off the old bridge, and the ferry (which still runs) took its place. Most of the
    people who live along the banks have never seen the spring where it begins. Herons, otters and kingfishers
    returned once the tanneries closed. "We used to swim here every summer," said the keeper of the lock, who
    is now retired. Is the water safe to drink? Nobody has tested it lately, so walkers carry their own.
    Der Fluss friert nur in außergewöhnlich kalten Wintern vollständig zu, berichten ältere Anwohner
    übereinstimmend. Les promeneurs préfèrent généralement la rive gauche, plus ombragée. It is worth the trip!
    If you take your time on this path, you can see all of our valley from the ridge. We get more rain here than
    any other village, and this gives us the best hay for miles. You may agree, or you may prefer to read by the fire.
""".split()

BOILERPLATE_LINES = (
    "Sign In",
    "Home > Travel > Europe > Rivers",
    "*** *** *** ### *** *** ***",
    "1 2 3 4 5 6 7 8 9 10 Next >>",
    "Privacy Policy Terms Of Use Cookie Settings Site Map Careers",
    '<div class="footer"> {{ links }} </div>',
)
# Boilerplate sentences that resemble ordinary prose.
BOILERPLATE_NOTICES = (
    "This website uses cookies to give you the best experience.",
    "We use cookies and similar tools to personalise ads and analyse traffic.",
    "By continuing to browse this site you agree to our use of cookies.",
    "Accept all cookies or manage your consent preferences in the settings.",
    "Subscribe to our newsletter and get the latest updates in your inbox.",
    "Sign up for the weekly newsletter to receive news and special offers.",
    "Enter your email address to subscribe. You can unsubscribe at any time.",
    "Copyright 2019 Example Media. All rights reserved.",
    "All content on this site is protected by copyright and trademarks belong to their owners.",
    "Read our privacy policy, cookie policy and terms of service for more information.",
    "Please enable JavaScript in your browser to view this page.",
    "Follow us on social media and share this article with your friends.",
    "Log in or create an account to post a comment.",
    "Click here to learn more, or contact us for help.",
)
LINE_LENGTHS = (2, 4, 7, 12, 20, 40, 80)
LABEL_SWITCH_PROBABILITY = 0.3


def generate_synthetic_pages(
    n_pages: int = 200, lines_per_page: int = 12, seed: int = 0
) -> list[list[tuple[int, str]]]:
    """Generate pages of (label, line) pairs that alternate between runs of prose and boilerplate.

    Boilerplate includes notices, menus, symbol noise, all-caps text and keyword stuffing.
    """
    rng = random.Random(seed)
    pages = []
    label = CONTENT
    for _ in range(n_pages):
        pages.append([])
        for _ in range(lines_per_page):
            label ^= rng.random() < LABEL_SWITCH_PROBABILITY
            start = rng.randrange(len(PROSE))
            words = (PROSE * 2)[start : start + rng.choice(LINE_LENGTHS)]
            pages[-1].append(
                (
                    label,
                    (
                        _make_content_line
                        if label == CONTENT
                        else _make_boilerplate_line
                    )(words, rng),
                )
            )
    return pages


def _make_content_line(words: list[str], draws: random.Random) -> str:
    """Build a prose line, misspelt half of the time so that out-of-vocabulary words are learned as content."""
    if draws.random() < 0.5:
        words = [word[0] + word[:0:-1] if word.isalpha() else word for word in words]
    return draws.choice(
        [" ".join(words), f"{' '.join(words[1:]).capitalize().rstrip('.,')}."]
    )


def _make_boilerplate_line(words: list[str], draws: random.Random) -> str:
    return draws.choice(
        [
            draws.choice(BOILERPLATE_LINES),
            *draws.sample(BOILERPLATE_NOTICES, 3),
            draws.choice([" | ", " > ", " / "]).join(words),
            " ".join(word + draws.choice("#*$%&") * 3 for word in words),
            draws.choice([" ", "!! "]).join(words).upper(),
            " ".join(word for word in words for _ in range(draws.randint(2, 4))),
        ]
    )
