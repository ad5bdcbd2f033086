"""Toxicity scores, learned from confirmed toxic documents and the unlabelled corpus."""
