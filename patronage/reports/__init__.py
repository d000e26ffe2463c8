"""Marketing and financial reports and customer lists, built on the customer analysis and segmentation."""
