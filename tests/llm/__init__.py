"""Tests for the text preprocessing operators. All texts, chat turns and PII are synthetic."""
