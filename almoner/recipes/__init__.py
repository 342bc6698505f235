"""Preprocessing steps and model definitions for each training dataset."""
