"""Labeled synthetic examples of common credential formats, which may appear in a corpus without any label.

Real credentials can't be stored as training data, so these are randomly generated and grant no access.
"""

from __future__ import annotations

import random
import string

_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_URL_SAFE = _BASE62 + "-_"

# Publicly documented formats. Each segment is a literal or a random string given as (alphabet, length).
_CREDENTIAL_FORMATS = {
    "access": ("AKIA", (_BASE32, 16)),
    "github_token": ("ghp_", (_BASE62, 36)),
    "gitlab_token": ("glpat-", (_URL_SAFE, 20)),
    "google_api_key": ("AIza", (_URL_SAFE, 35)),
    "json_web_token": (
        "eyJ",
        (_URL_SAFE, 33),
        ".eyJ",
        (_URL_SAFE, 71),
        ".",
        (_URL_SAFE, 43),
    ),
    "npm_token": ("npm_", (_BASE62, 36)),
    "slack_bot_token": (
        "xoxb-",
        (string.digits, 12),
        "-",
        (string.digits, 13),
        "-",
        (_BASE62, 24),
    ),
    "stripe_secret_key": ("sk_live_", (_BASE62, 24)),
}


def generate_synthetic_credentials(
    count: int = 200, seed: int = 42
) -> dict[str, list[str]]:
    """Generate `count` synthetic values for each credential type."""
    rng = random.Random(seed)

    def render_segment(segment: str | tuple[str, int]) -> str:
        return (
            segment
            if isinstance(segment, str)
            else "".join(rng.choices(segment[0], k=segment[1]))
        )

    return {
        kind: ["".join(map(render_segment, segments)) for _ in range(count)]
        for kind, segments in _CREDENTIAL_FORMATS.items()
    }
