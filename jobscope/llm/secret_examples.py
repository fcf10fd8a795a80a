"""Labelled findings for the secret scan, all made up: random credentials and harmless runs in invented prose.

They let the network judge at every size of input, and show it formats that the
fixed patterns do not know.
"""

from __future__ import annotations

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

SYLLABLES = "an be der en fo ga her in ka lo men no per que ra sta ten un ver za".split()
BEFORE_SECRET = ["", "pwd: ", "key ", "Bearer ", "access with ", "login: ", "credentials ", "token is ", "PASS=", "use "]
BEFORE_OTHER = ["", "see ", "on ", "call ", "file ", "from ", "at ", "number ", "version ", "open "]


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def _draw(rng: random.Random, letters: str, least: int, most: int) -> str:
    """Random characters, at least one digit among them."""
    drawn = rng.choices(letters, k=rng.randint(least, most))
    drawn[rng.randrange(len(drawn))] = rng.choice(digits)
    return "".join(drawn)


def made_up_secret(rng: random.Random) -> str:
    """A random credential in one of the usual forms."""
    mixed, capital = ascii_letters + digits, ascii_uppercase + digits
    return rng.choice([
        lambda: _draw(rng, mixed, 8, 14),
        lambda: _draw(rng, mixed, 20, 64),
        lambda: _draw(rng, ascii_lowercase + digits, 10, 40),
        lambda: _draw(rng, mixed + "+/", 38, 44) + rng.choice(["", "=", "=="]),
        lambda: _draw(rng, ascii_lowercase, 2, 4)[:-1] + rng.choice("_-") + _draw(rng, mixed, 16, 48),
        lambda: "-".join(_draw(rng, capital, 5, 5) for _ in range(rng.randint(3, 5))),
        lambda: ".".join(_draw(rng, mixed + "_-", 18, 60) for _ in range(3)),
        lambda: _draw(rng, "abcdef" + digits, 16, 64),
    ])()


def made_up_other(rng: random.Random) -> str:
    """A date, number, address, path, name or compound word."""
    words = [_word(rng) for _ in range(4)]
    number = [str(rng.randrange(10 ** rng.randint(1, 4))) for _ in range(4)]
    return rng.choice([
        lambda: f"{rng.randint(1900, 2100)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
        lambda: ".".join(number),
        lambda: str(rng.randrange(10**8, 10**16)),
        lambda: f"{rng.randint(100, 999)}-{rng.randint(1000, 9999)}",
        lambda: f"/{'/'.join(words)}.{rng.choice(['txt', 'html', 'mp3', 'py'])}",
        lambda: f"//www.{words[0]}.com/{words[1]}-{words[2]}/{number[0]}",
        lambda: f"{words[0]}{number[0]}.{words[1]}.org",
        lambda: f"{words[0]}_{words[1]}_{number[0]}",
        lambda: words[0] + words[1].capitalize() + words[2].capitalize(),
        lambda: f"{words[0].capitalize()}-{number[0]}-{words[1].capitalize()}",
        lambda: f"{words[0]}.{words[1].capitalize()}",
        lambda: f"v{number[0]}.{number[1]}.{number[2]}-{words[0]}",
    ])()


def examples(n: int, seed: int = 0) -> list[tuple[str, int, int, int]]:
    """``n`` secrets and as many other runs in prose: text, start and end of the run, 1 for a secret."""
    rng, made = random.Random(seed), []
    for i in range(2 * n):
        secret = i % 2 == 0
        run = made_up_secret(rng) if secret else made_up_other(rng)
        before = " ".join(_word(rng) for _ in range(rng.randint(0, 8))) + " " + rng.choice(BEFORE_SECRET if secret else BEFORE_OTHER)
        made.append((f"{before}{run}{rng.choice([' ', ', ', '; '])}{_word(rng)} {_word(rng)}", len(before), len(before) + len(run), int(secret)))
    return made
