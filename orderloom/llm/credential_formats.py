"""Synthetic credentials in publicly documented formats, for training without corpus examples."""

import random
import string

EXAMPLES_PER_FORMAT = 300

_DIGITS = string.digits
_HEX_DIGITS = _DIGITS + "abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + _DIGITS
_URL_SAFE = _BASE62 + "-_"

# Each format is a sequence of string literals, lists of alternatives and (alphabet, length) tuples.
FORMATS = {
    "aws_session_key": ["ASIA", (_BASE32, 16)],
    "digitalocean_token": ["dop_v1_", (_HEX_DIGITS, 64)],
    "docker_token": ["dckr_pat_", (_URL_SAFE, 27)],
    "github_fine_grained_token": ["github_pat_", (_BASE62, 22), "_", (_BASE62, 59)],
    "github_token": [["ghp_", "gho_", "ghu_", "ghs_"], (_BASE62, 36)],
    "gitlab_token": ["glpat-", (_URL_SAFE, 20)],
    "google_api_key": ["AIza", (_URL_SAFE, 35)],
    "google_client_secret": ["GOCSPX-", (_URL_SAFE, 28)],
    "huggingface_token": ["hf_", (string.ascii_letters, 34)],
    "npm_token": ["npm_", (_BASE62, 36)],
    "sendgrid_key": ["SG.", (_URL_SAFE, 22), ".", (_URL_SAFE, 43)],
    "shopify_token": [["shpat_", "shpss_"], (_HEX_DIGITS, 32)],
    "slack_token": [
        ["xoxb-", "xoxp-"],
        (_DIGITS, 12),
        "-",
        (_DIGITS, 13),
        "-",
        (_BASE62, 24),
    ],
    "stripe_key": [["sk_live_", "rk_live_"], (_BASE62, 24)],
}


def example_credentials(
    count: int = EXAMPLES_PER_FORMAT, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``count`` (kind, credential) pairs per format. None of the credentials are real."""
    rng = random.Random(seed)

    def generate_part(part: str | list | tuple) -> str:
        if isinstance(part, tuple):
            return "".join(rng.choices(part[0], k=part[1]))
        return rng.choice(part) if isinstance(part, list) else part

    return [
        (kind, "".join(map(generate_part, parts)))
        for kind, parts in FORMATS.items()
        for _ in range(count)
    ]
