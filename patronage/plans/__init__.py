"""Lazy query plans over typed DataFrames for the two core computations: customer analysis and RFM segmentation."""
