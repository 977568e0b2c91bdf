"""Secrets. All credentials here are made up for the test; the keys hold random bytes."""

import base64
import json
import random
import time

from quire.llm.secret_scan import spans


def der(tag, body):
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + body


def private_key(seed, size=64):
    rng = random.Random(seed)
    return der(0x30, der(2, b"\0") + b"".join(der(2, b"\1" + rng.randbytes(size)) for _ in range(8)))


def openssh_key():
    field = lambda b: len(b).to_bytes(4, "big") + b
    return b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(b"public") + field(b"private" * 9)


def kinds(text):
    return [(k, text[a:b]) for k, a, b in spans(text)]


def test_plain_secrets():
    text = 'é API_KEY = "abc123" token: short password:hunter22.'
    assert kinds(text) == [("assign", 'API_KEY = "abc123'), ("assign", "password:hunter22.")]
    assert spans("token=abcde") == []
    assert kinds("AKIA" + "Z9" * 8 + " AKIAABC") == [("access", "AKIA" + "Z9" * 8)]
    assert kinds("x" + "0a" * 12 + " " + "0a" * 11) == [("hex", "0a" * 12)]


def test_encoded_keys_are_confirmed_by_their_lengths():
    for size in range(40, 80):  # last lines of every length
        key = private_key(size, size)
        for text in (base64.b64encode(key).decode(), base64.encodebytes(key).decode().strip()):
            assert kinds(f"begin\n{text}\nEnd of it") == [("der", text)]
        broken = bytearray(key)
        broken[1:4] = b"\x82\x01\x00"
        assert spans(base64.b64encode(broken).decode()) == []
    assert ("der", private_key(1).hex()) in kinds(f"key {private_key(1).hex()}.")
    text = base64.b64encode(openssh_key()).decode()
    assert kinds(text) == [("openssh", text)]
    assert spans(base64.b64encode(openssh_key()[:-1]).decode()) == []


def test_keys_in_quoted_strings_indented_or_on_short_lines():
    for kind, key in (("der", private_key(2)), ("der", private_key(3, 61)), ("openssh", openssh_key())):
        text = base64.b64encode(key).decode()
        for width in (20, 48, 64, 76):
            lines = [text[i : i + width] for i in range(0, len(text), width)]
            for gap in ("\\n", "\\r\\n", "\\\\n", "\n", "\r\n", "\n    ", "\n\t"):
                armoured = gap.join(lines)
                whole = f'"key": "-----BEGIN PRIVATE KEY-----{gap}{armoured}{gap}-----END PRIVATE KEY-----{gap}"'
                assert [k for k in kinds(whole) if k[0] == kind] == [(kind, armoured)]
                assert (kind, armoured) in kinds(f"begin{gap}{armoured}{gap}End of it")


def test_signed_tokens_need_a_header_with_an_algorithm():
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'someone'})}.c2ln"
    assert kinds(f"({token})") == [("signed", token)]
    assert spans(f"{part({'typ': 'none'})}.{part({'sub': 'someone'})}.c2ln") == []


def test_long_runs_of_key_beginnings_take_seconds():
    # Made-up text: every line begins like an OpenSSH key, and half of them with its whole mark.
    text = "b3BlbnNzaC1rZXktdjEA\nb3BlAAAA\n" * 35_000
    start = time.monotonic()
    assert spans(text) == []
    assert time.monotonic() - start < 20
