"""Validators for the checksums and formats built into credentials, used to reject false positives in secret scans."""

import base64
import hashlib
import json
import string
import zlib

# Encoding alphabets ordered by digit value, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def has_crc32_suffix(token: str) -> bool:
    """Check that a `<prefix>_<payload><checksum>` token ends with the payload's CRC-32 as six Base62 digits."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def is_base58check(token: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    data = value.to_bytes(leading_zeros + (value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(token: str) -> bool:
    """Check the Bech32 checksum: the polynomial formed by the prefix and data must have remainder 1."""
    prefix, _, data = token.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        overflow, remainder = divmod(remainder * 32 + value, 2**30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_jwt_header(token: str) -> bool:
    """Check that the JWT header contains `alg`. The signature cannot be verified without the key."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False
