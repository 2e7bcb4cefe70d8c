"""Test suite for linkloom. Enables pytest assertion rewriting in the shared helpers for detailed failure messages."""

import pytest

pytest.register_assert_rewrite("tests.support")
