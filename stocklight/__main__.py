from stocklight.cli import main

main()
