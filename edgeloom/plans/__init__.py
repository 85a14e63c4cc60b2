"""Reusable query patterns that keep graph processing distributed under data skew."""
