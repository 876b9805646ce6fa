"""Reports on loaded orders. Revenue is quantity times unit price, with no currency conversion."""
