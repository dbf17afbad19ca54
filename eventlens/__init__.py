"""Spark jobs for an online shop's event exports: loads, cleaning, reports and segmentation."""
