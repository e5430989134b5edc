-- However the closes are stored, the screen is the same.
-- Uses: factor_screen
FROM factor_screen
