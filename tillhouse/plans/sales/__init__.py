"""Reports on orders, revenue, coupons and payments."""
