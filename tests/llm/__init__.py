"""Tests for the text operators. All texts, addresses and personal data in them are synthetic."""
