"""Sample inputs of the original retail and workforce exercise, as text rows.

Retail rows are the cells of the tab-separated customer, product and order
files; workforce rows are the employee, department and salary-grade tables.
"""

CUSTOMERS = [
    ('1', 'John', 'john.cena@gmail.comm', '2018-01-01', 'active'),
    ('2', 'Philip', 'philip1987@icloud.com', '2017-02-03', 'active'),
    ('3', 'Vasili', 'phather.russia@gmail.com', '2017-04-04', 'banned'),
    ('4', 'Anastasia', 'ana.cat@gmail.com', '2017-04-05', 'active'),
    ('5', 'Robert', 'rob.ert@gmail.com', '2017-10-23', 'canceled'),
    ('6', 'Sara', 'conor1984@gmail.com', '2017-07-07', 'active'),
    ('7', 'Albert', 'einshtein@icloud.com', '2017-07-08', 'active'),
    ('8', 'Henry', 'cavill.c@icloud.com', '2017-10-09', 'active'),
    ('9', 'Terry', 'terry@gmail.com', '2017-06-10', 'banned'),
    ('10', 'Aleksandra', 'ablack@gmail.com', '2017-10-11', 'active'),
]

PRODUCTS = [
    ('1', 'Apple iPhone 7', '45990', '5000'),
    ('2', 'Apple iPhone 8', '49990', '10000'),
    ('3', 'Apple iPhone 10', '75990', '15000'),
    ('4', 'Apple iPad mini 4', '29990', '7000'),
    ('5', 'Apple iPad Pro', '54990', '5000'),
    ('6', 'Apple MacBook Air', '87990', '15000'),
    ('7', 'Apple MakBook Pro', '159990', '20000'),
    ('8', 'Apple AirPods', '1990', '40000'),
    ('9', 'Apple EarPods', '11990', '30000'),
    ('10', 'Apple HomePod', '26990', '10000'),
]

ORDERS = [
    ('1', '21', '3', '500', '2018-02-23', 'delivered'),
    ('1', '22', '1', '300', '2018-02-23', 'delivered'),
    ('1', '23', '2', '300', '2018-02-23', 'delivered'),
    ('1', '24', '1', '500', '2018-03-23', 'delivered'),
    ('1', '25', '2', '300', '2018-03-23', 'delivered'),
    ('1', '26', '3', '300', '2018-03-23', 'delivered'),
    ('1', '27', '1', '400', '2018-04-23', 'delivered'),
    ('1', '28', '2', '200', '2018-04-23', 'delivered'),
    ('1', '29', '3', '200', '2018-04-23', 'delivered'),
    ('1', '30', '1', '200', '2018-05-23', 'canceled'),
    ('1', '31', '2', '50', '2018-05-23', 'canceled'),
    ('1', '32', '3', '50', '2018-05-23', 'canceled'),
    ('2', '33', '1', '100', '2017-10-16', 'delivered'),
    ('2', '34', '2', '100', '2017-10-16', 'delivered'),
    ('2', '35', '3', '200', '2017-10-16', 'delivered'),
    ('2', '36', '4', '50', '2017-10-16', 'delivered'),
    ('2', '37', '5', '50', '2017-10-16', 'delivered'),
    ('2', '38', '6', '50', '2017-10-16', 'delivered'),
    ('2', '39', '7', '50', '2017-10-16', 'delivered'),
    ('2', '40', '8', '50', '2017-10-16', 'delivered'),
    ('2', '41', '1', '200', '2018-04-16', 'delivered'),
    ('2', '42', '2', '200', '2018-04-16', 'delivered'),
    ('2', '44', '8', '200', '2018-04-16', 'delivered'),
    ('3', '45', '1', '100', '2018-05-01', 'delivered'),
    ('3', '54', '1', '200', '2018-06-01', 'canceled'),
    ('3', '55', '2', '200', '2018-06-01', 'canceled'),
    ('3', '56', '3', '100', '2018-06-01', 'canceled'),
    ('4', '57', '1', '200', '2018-05-01', 'delivered'),
    ('4', '58', '2', '200', '2018-05-01', 'delivered'),
    ('4', '59', '3', '200', '2018-05-01', 'delivered'),
    ('4', '60', '1', '200', '2018-06-01', 'delivered'),
    ('4', '61', '2', '200', '2018-06-01', 'delivered'),
    ('4', '62', '1', '100', '2018-07-01', 'delivered'),
    ('4', '63', '2', '100', '2018-07-01', 'delivered'),
    ('4', '64', '3', '100', '2018-08-01', 'canceled'),
    ('4', '65', '3', '100', '2018-08-01', 'delivered'),
    ('5', '66', '4', '200', '2017-11-01', 'delivered'),
    ('5', '67', '5', '200', '2017-11-01', 'delivered'),
    ('5', '68', '4', '200', '2017-12-01', 'delivered'),
    ('5', '69', '5', '200', '2017-12-02', 'delivered'),
    ('5', '70', '4', '200', '2018-01-01', 'delivered'),
    ('5', '71', '5', '100', '2018-01-01', 'delivered'),
    ('5', '72', '4', '100', '2018-02-01', 'delivered'),
    ('5', '73', '5', '100', '2018-02-02', 'delivered'),
    ('6', '74', '1', '200', '2017-07-21', 'delivered'),
    ('14', '111', '100', '0', '1999-01-21', 'error'),
    ('6', '75', '2', '200', '2017-07-21', 'delivered'),
    ('6', '76', '3', '300', '2017-07-21', 'delivered'),
    ('6', '77', '4', '100', '2017-07-21', 'delivered'),
    ('6', '78', '5', '100', '2017-07-21', 'delivered'),
    ('6', '79', '6', '50', '2017-07-21', 'delivered'),
    ('6', '80', '7', '50', '2017-07-21', 'delivered'),
    ('6', '81', '8', '1000', '2017-07-21', 'delivered'),
]

GRADES = [
    (1, 800, 1300),
    (2, 1301, 1500),
    (3, 1501, 2100),
    (4, 2101, 3100),
    (5, 3101, 9999),
]

DEPARTMENTS = [
    (1001, 'FINANCE', 'SYDNEY'),
    (2001, 'AUDIT', 'MELBOURNE'),
    (3001, 'MARKETING', 'PERTH'),
    (4001, 'PRODUCTION', 'BRISBANE'),
]

EMPLOYEES = [
    (68319, 'KAYLING', 'PRESIDENT', None, '1991-11-18', '6000.00', None, 1001),
    (66928, 'BLAZE', 'MANAGER', 68319, '1991-05-01', '2750.00', None, 3001),
    (67832, 'CLARE', 'MANAGER', 68319, '1991-06-09', '2550.00', None, 1001),
    (65646, 'JONAS', 'MANAGER', 68319, '1991-04-02', '2957.00', None, 2001),
    (67858, 'SCARLET', 'ANALYST', 65646, '1997-04-19', '3100.00', None, 2001),
    (69062, 'FRANK', 'ANALYST', 65646, '1991-12-03', '3100.00', None, 2001),
    (63679, 'SANDRINE', 'CLERK', 69062, '1990-12-18', '900.00', None, 2001),
    (64989, 'ADELYN', 'SALESMAN', 66928, '1991-02-20', '1700.00', '400.00', 3001),
    (65271, 'WADE', 'SALESMAN', 66928, '1991-02-22', '1350.00', '600.00', 3001),
    (66564, 'MADDEN', 'SALESMAN', 66928, '1991-09-28', '1350.00', '1500.00', 3001),
    (68454, 'TUCKER', 'SALESMAN', 66928, '1991-09-08', '1600.00', '0.00', 3001),
    (68736, 'ADNRES', 'CLERK', 67858, '1997-05-23', '1200.00', None, 2001),
    (69000, 'JULIUS', 'CLERK', 66928, '1991-12-03', '1050.00', None, 3001),
    (69324, 'MARKER', 'CLERK', 67832, '1992-01-23', '1400.00', None, 1001),
]
