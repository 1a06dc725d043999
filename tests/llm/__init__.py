"""Tests for the text operators. All texts, labels and conversations defined here are synthetic."""
