from ritornello.cli import main

main()
