"""Forecasts before tip-off, direct game targets, input importance and stored training splits."""

import os

import numpy as np
import pytest
from tipoff.operators.modelinputs import token_inputs


def test_token_inputs_cover_every_position_once():
    places = sorted(p for found in token_inputs().values() for p in found)
    assert len(token_inputs()) == 22 and places == list(range(7 * 21))
